-- The latest record of each station for each planned hour.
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
)
SELECT station_id, scheduled_at, ingested_at, num_bikes_available, num_docks_available
FROM status_records
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, scheduled_at ORDER BY ingested_at DESC, doc_id DESC, record_index DESC
) = 1
