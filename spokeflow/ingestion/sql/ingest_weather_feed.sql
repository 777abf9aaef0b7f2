-- One row per position of each usable document's arrays, up to the shortest.
WITH weather_responses AS (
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
)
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
