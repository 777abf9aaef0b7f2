-- Stretches of the collection period without a temperature.
WITH hourly_rows AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour, count(*) AS snapshots
    FROM station_status
    GROUP BY ALL
),
all_hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hourly_rows
),
holes AS (
    SELECT hour, snapshots, epoch(hour) / 3600 - row_number() OVER (ORDER BY hour) AS stretch
    FROM all_hours
    LEFT JOIN hourly_rows USING (hour)
    WHERE hour NOT IN (SELECT time FROM weather WHERE temperature_2m IS NOT NULL)
)
SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
       coalesce(sum(snapshots), 0)::BIGINT AS snapshots,
       (92 - ((SELECT max((ingested_at AT TIME ZONE 'UTC')::DATE) FROM station_status)
              - min((hour AT TIME ZONE 'UTC')::DATE)))::INTEGER AS days_left
FROM holes
GROUP BY stretch
