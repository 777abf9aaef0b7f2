-- The records of all usable status documents per hour, with the first forecast for that hour.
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
records AS (
    SELECT * EXCLUDE (body, doc, stations),
           unnest(stations) AS record, (generate_subscripts(stations, 1) - 1)::INTEGER AS record_index
    FROM usable
),
status_records AS (
    SELECT doc_id, record_index, source_id, attempt_id, url, scheduled_at, fetched_at AS ingested_at,
           CASE WHEN regexp_full_match(record -> 'station_id', '-?[0-9]+|"[0-9]+"')
                THEN TRY_CAST(record ->> 'station_id' AS BIGINT) END AS station_id,
           CASE WHEN regexp_full_match(record -> 'num_bikes_available', '-?[0-9]+|"[0-9]+"')
                THEN TRY_CAST(record ->> 'num_bikes_available' AS INTEGER) END AS num_bikes_available,
           CASE WHEN regexp_full_match(record -> 'num_docks_available', '-?[0-9]+|"[0-9]+"')
                THEN TRY_CAST(record ->> 'num_docks_available' AS INTEGER) END AS num_docks_available,
           CASE WHEN (record -> 'is_installed')::VARCHAR IN ('true', '1') THEN true
                WHEN (record -> 'is_installed')::VARCHAR IN ('false', '0') THEN false END AS is_installed,
           CASE WHEN (record -> 'is_renting')::VARCHAR IN ('true', '1') THEN true
                WHEN (record -> 'is_renting')::VARCHAR IN ('false', '0') THEN false END AS is_renting
    FROM records
    WHERE feed = 'station_status'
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
weather_elements AS (
    SELECT doc_id, fetched_at, unnest(range(shortest))::INTEGER AS hour_index,
           unnest(json_extract_string(doc, '$.hourly.time[*]')) AS time_text,
           unnest(json_extract(doc, '$.hourly.temperature_2m[*]')) AS temperature_2m,
           unnest(json_extract(doc, '$.hourly.windspeed_10m[*]')) AS windspeed_10m,
           unnest(json_extract(doc, '$.hourly.precipitation[*]')) AS precipitation
    FROM weather_arrays
),
forecasts AS (
    SELECT doc_id, hour_index,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d')
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' END AS time,
           CASE WHEN json_type(temperature_2m) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (temperature_2m)::DOUBLE END AS temperature_2m,
           CASE WHEN json_type(windspeed_10m) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (windspeed_10m)::DOUBLE END AS windspeed_10m,
           CASE WHEN json_type(precipitation) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (precipitation)::DOUBLE END AS precipitation,
           fetched_at AS ingested_at
    FROM weather_elements
    WHERE hour_index IS NOT NULL
),
first_forecasts AS (
    SELECT *
    FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at, temperature_2m, precipitation) = 1
),
hours AS (
    SELECT station_id, is_installed, is_renting, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour,
           count(*) AS snapshots,
           avg(num_bikes_available) AS avg_bikes_available, avg(num_docks_available) AS avg_docks_available,
           max(num_bikes_available) AS max_bikes_available, max(num_docks_available) AS max_docks_available
    FROM status_records
    GROUP BY ALL
)
SELECT hours.*, temperature_2m, precipitation
FROM hours LEFT JOIN first_forecasts ON time = snapshot_hour
