-- The top-level fields of the station records, by JSON type.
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
fields AS (
    SELECT doc_id, record_index, feed, source_id, fetched_at,
           unnest(json_keys(record)) AS field_name, unnest(json_extract(record, '$.*')) AS value,
           generate_subscripts(json_keys(record), 1) AS place
    FROM records
    WHERE json_type(record) = 'OBJECT'
),
last_values AS (
    SELECT *
    FROM fields
    QUALIFY row_number() OVER (PARTITION BY doc_id, record_index, field_name ORDER BY place DESC) = 1
)
SELECT feed, field_name,
       CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'float'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(*) AS records, count(DISTINCT source_id) AS sources, min(fetched_at) AS first_seen
FROM last_values
GROUP BY ALL
