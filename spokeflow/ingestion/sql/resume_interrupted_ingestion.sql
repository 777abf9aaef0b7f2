-- What an uninterrupted load stores, per table and planned hour.
WITH station_responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM station_docs
    WHERE http_status BETWEEN 200 AND 299
),
usable AS (
    SELECT *, json_extract(doc, '$.data.stations[*]') AS stations
    FROM station_responses
    WHERE json_type(doc, '$.data.stations') = 'ARRAY'
),
weather_responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM weather_docs
    WHERE http_status BETWEEN 200 AND 299
),
weather_arrays AS (
    SELECT *, ['time', 'temperature_2m', 'windspeed_10m', 'precipitation'] AS names,
           list_min([json_array_length(doc, '$.hourly.' || name) FOR name IN names])::INTEGER AS shortest
    FROM weather_responses
    WHERE [json_type(doc, '$.hourly.' || name) FOR name IN names] = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
),
sizes AS (
    SELECT 'station_status' AS target, scheduled_at, len(stations) AS n FROM usable WHERE feed = 'station_status'
    UNION ALL
    SELECT 'weather', scheduled_at, shortest FROM weather_arrays
)
SELECT target, scheduled_at, count(*) AS documents, sum(n)::BIGINT AS stored_rows
FROM sizes
WHERE n > 0
GROUP BY ALL
