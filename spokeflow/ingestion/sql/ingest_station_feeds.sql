-- The status records of attempts that fetched both feeds from the addresses their source gave.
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
entries AS (
    SELECT attempt_id, source_id, language,
           unnest(json_extract(feeds, '$[*]')) AS entry, generate_subscripts(json_extract(feeds, '$[*]'), 1) AS place
    FROM feed_lists
),
urls AS (
    SELECT attempt_id, entry ->> 'name' AS feed_name, source_id, language, entry ->> 'url' AS url
    FROM entries
    WHERE feed_name IS NOT NULL AND url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY attempt_id, feed_name ORDER BY place DESC) = 1
),
listed_documents AS (
    SELECT d.attempt_id, d.doc_id, d.feed
    FROM usable d
    JOIN urls u ON u.attempt_id = d.attempt_id AND u.feed_name = d.feed AND u.url = d.url
),
loaded_status AS (
    SELECT *
    FROM status_records
    WHERE doc_id IN (SELECT doc_id FROM listed_documents)
      AND attempt_id IN (SELECT attempt_id FROM listed_documents WHERE feed = 'station_information')
)
SELECT source_id, attempt_id, station_id, num_bikes_available, num_docks_available, is_installed, is_renting,
       ingested_at
FROM loaded_status
