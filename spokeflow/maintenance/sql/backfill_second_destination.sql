-- Each day's rows loaded before December 2026, and since.
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingested_day,
       count(*) FILTER (loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS rows_before,
       count(*) - rows_before AS rows_added, count(*) AS rows_after, sum(num_bikes_available)::BIGINT AS bikes_after
FROM station_status
GROUP BY ingested_day
