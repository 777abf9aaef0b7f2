-- Each day's rows before and after keeping sixty days back from the latest.
WITH days AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingested_day, count(*) AS rows_before,
           max(ingested_day) OVER () - ingested_day > 60 AS expired
    FROM station_status
    GROUP BY ingested_day
)
SELECT ingested_day, rows_before, if(expired, 0, rows_before) AS rows_after, expired FROM days
