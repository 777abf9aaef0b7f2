-- Status rows that find a forecast within each look-back.
WITH hourly_rows AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour, count(*) AS snapshots
    FROM station_status
    GROUP BY ALL
),
counts AS (
    SELECT past_days, (SELECT count(*) FROM station_status) AS total_rows,
           (SELECT coalesce(sum(snapshots), 0)::BIGINT FROM hourly_rows WHERE hour IN (
               SELECT time FROM weather
               WHERE (time AT TIME ZONE 'UTC')::DATE >= (ingested_at AT TIME ZONE 'UTC')::DATE - past_days
           )) AS matched_rows
    FROM (VALUES (0), (4), (92)) AS look_backs (past_days)
)
SELECT *, matched_rows / nullif(total_rows, 0) AS coverage FROM counts
