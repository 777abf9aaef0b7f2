-- The values outside lists in the undeclared fields of the stored records.
WITH RECURSIVE station_responses AS (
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
loading_documents AS (
    SELECT doc_id
    FROM usable
    WHERE doc_id IN (SELECT doc_id FROM listed_documents)
      AND attempt_id IN (SELECT attempt_id FROM listed_documents GROUP BY attempt_id HAVING count(DISTINCT feed) = 2)
    QUALIFY feed = 'station_status'
        OR row_number() OVER (PARTITION BY feed, source_id ORDER BY fetched_at DESC, doc_id DESC) = 1
),
stored AS MATERIALIZED (
    SELECT feed, doc_id, record_index, record
    FROM records
    WHERE doc_id IN (SELECT doc_id FROM loading_documents) AND json_type(record) = 'OBJECT'
),
-- Every value of a record: the innermost list element that holds it, and its pointer from there.
nodes AS (
    SELECT feed, doc_id, record_index, feed AS names, NULL::VARCHAR AS child_table, '' AS element, '' AS field,
           record AS value
    FROM stored
    UNION ALL
    SELECT feed, doc_id, record_index,
           names || CASE WHEN NOT in_list THEN '__' || steps[place] WHEN field = '' THEN '__list' ELSE '' END AS own_names,
           CASE WHEN in_list THEN own_names ELSE child_table END,
           CASE WHEN in_list THEN element || field || '/' || (place - 1) ELSE element END,
           CASE WHEN in_list THEN '' ELSE field || '/' || replace(replace(steps[place], '~', '~0'), '/', '~1') END,
           part
    FROM (
        SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, json_type(value) = 'ARRAY' AS in_list, json_keys(value) AS steps,
                   CASE WHEN in_list THEN json_extract(value, '$[*]') ELSE json_extract(value, '$.*') END AS parts
            FROM nodes
        )
    )
    WHERE in_list OR NOT list_contains(steps[place + 1:], steps[place])
),
scalars AS (
    SELECT feed, child_table, doc_id, record_index, element, field,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
                WHEN json_type(value) = 'DOUBLE' THEN 'float'
                WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'boolean' END AS json_type,
           CASE WHEN json_type <> 'float' THEN value ->> '$' END AS text_value,
           CASE WHEN json_type = 'float' THEN (value ->> '$')::DOUBLE END AS float_value
    FROM nodes
    WHERE json_type(value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT feed, doc_id, record_index, field, json_type, text_value, float_value
FROM scalars
WHERE element = '' AND NOT list_contains(
    CASE feed
        WHEN 'station_status' THEN ['station_id', 'num_bikes_available', 'num_docks_available', 'is_installed',
                                    'is_renting', 'num_bikes_available_types', 'ingested_at', 'loaded_at']
        ELSE ['station_id', 'station_code', 'name', 'lat', 'lon', 'capacity', 'rental_methods']
    END,
    split_part(field, '/', 2)
)
