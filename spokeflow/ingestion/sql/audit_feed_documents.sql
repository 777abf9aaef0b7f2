-- The first fault of each landed document, or the length of the array it should have.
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
discovery_responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM discovery_docs
    WHERE http_status BETWEEN 200 AND 299
),
feed_lists AS (
    SELECT attempt_id, source_id,
           coalesce(json_array_length(doc, '$.data.feeds') > 0, false) AS is_direct,
           CASE WHEN NOT is_direct THEN json_keys(doc, '$.data')[1] END AS language,
           CASE WHEN is_direct THEN doc -> '$.data.feeds' ELSE json_extract(doc, '$.data.*')[1] -> 'feeds' END AS feeds
    FROM discovery_responses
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
deliveries AS (
    SELECT 'discovery_docs' AS origin, attempt_id AS doc_id, http_status, body FROM discovery_docs
    UNION ALL
    SELECT 'station_docs', doc_id, http_status, body FROM station_docs
    UNION ALL
    SELECT 'weather_docs', doc_id, http_status, body FROM weather_docs
),
lengths AS (
    SELECT 'discovery_docs' AS origin, attempt_id AS doc_id, json_array_length(feeds)::INTEGER AS records
    FROM feed_lists
    WHERE json_type(feeds) = 'ARRAY'
    UNION ALL
    SELECT 'station_docs', doc_id, len(stations)::INTEGER FROM usable
    UNION ALL
    SELECT 'weather_docs', doc_id, shortest FROM weather_arrays
)
SELECT origin, doc_id, count(*) AS deliveries,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN records IS NULL THEN 'wrong_shape'
            ELSE 'ok' END AS verdict,
       records
FROM deliveries
LEFT JOIN lengths USING (origin, doc_id)
GROUP BY ALL
