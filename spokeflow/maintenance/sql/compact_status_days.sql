-- Each day's figures, which compaction must not change.
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingested_day, ingested_day < max(ingested_day) OVER () AS compacted,
       count(*) AS stored_rows, count(DISTINCT station_id) AS stations, sum(num_bikes_available)::BIGINT AS bikes
FROM station_status
GROUP BY ingested_day
