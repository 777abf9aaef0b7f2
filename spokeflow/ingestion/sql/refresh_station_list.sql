-- The records of each source's latest usable station list.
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
latest AS (
    SELECT doc_id
    FROM usable
    WHERE feed = 'station_information'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT source_id, fetched_at,
       CASE WHEN regexp_full_match(record -> 'station_id', '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(record ->> 'station_id' AS BIGINT) END AS station_id,
       CASE WHEN json_type(record, 'station_code') NOT IN ('ARRAY', 'OBJECT')
            THEN record ->> 'station_code' END AS station_code,
       CASE WHEN json_type(record, 'name') NOT IN ('ARRAY', 'OBJECT')
            THEN record ->> 'name' END AS name,
       CASE WHEN json_type(record -> 'lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record -> 'lat')::DOUBLE END AS lat,
       CASE WHEN json_type(record -> 'lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record -> 'lon')::DOUBLE END AS lon,
       CASE WHEN regexp_full_match(record -> 'capacity', '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(record ->> 'capacity' AS INTEGER) END AS capacity,
       CASE WHEN json_type(record, 'rental_methods') = 'ARRAY'
            THEN json_extract_string(record, '$.rental_methods[*]') END AS rental_methods
FROM records
WHERE doc_id IN (SELECT doc_id FROM latest)
