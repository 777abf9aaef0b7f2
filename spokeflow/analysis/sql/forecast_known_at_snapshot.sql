-- Every status row with the last capture of its hour up to that moment.
SELECT s.station_id, s.ingested_at, s.num_bikes_available, w.ingested_at AS forecast_at,
       w.temperature_2m, w.precipitation
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour FROM station_status) s
ASOF LEFT JOIN (SELECT DISTINCT * FROM weather) w ON s.hour = w.time AND s.ingested_at >= w.ingested_at
