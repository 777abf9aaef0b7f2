-- The second half of 2026 by the hour, widened to take in every status row.
WITH hours AS (
    SELECT unnest(generate_series(
        least(TIMESTAMP '2026-07-01 00:00', date_trunc('hour', min(ingested_at) AT TIME ZONE 'UTC')),
        greatest(TIMESTAMP '2026-12-31 23:00', max(ingested_at) AT TIME ZONE 'UTC'),
        INTERVAL 1 HOUR
    )) AS utc
    FROM station_status
)
SELECT utc AT TIME ZONE 'UTC' AS datetime, utc::DATE AS date, hour(utc)::INTEGER AS heure,
       (dayofweek(utc) + 1)::INTEGER AS jour_semaine, isodow(utc) > 5 AS est_weekend, month(utc)::INTEGER AS mois
FROM hours
