-- Each source's attempts, and its planned hours in which none of them could load.
WITH station_responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM station_docs
    WHERE http_status BETWEEN 200 AND 299
),
usable AS (
    SELECT *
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
sound AS (
    SELECT d.attempt_id
    FROM usable d
    JOIN urls u ON u.attempt_id = d.attempt_id AND u.feed_name = d.feed AND u.url = d.url
    WHERE d.feed IN ('station_information', 'station_status')
    GROUP BY ALL
    HAVING count(DISTINCT d.feed) = 2
),
attempts AS (
    SELECT attempt_id, min(source_id) AS source_id, min(scheduled_at) AS scheduled_at
    FROM (SELECT attempt_id, source_id, scheduled_at FROM discovery_docs
          UNION ALL
          SELECT attempt_id, source_id, scheduled_at FROM station_docs)
    GROUP BY ALL
),
judged AS (
    SELECT *, attempt_id IN (SELECT attempt_id FROM sound) AS loads FROM attempts
)
SELECT source_id, count(DISTINCT scheduled_at) AS hours_polled, count(*) AS attempts,
       count(*) FILTER (NOT loads) AS failed_attempts,
       count(DISTINCT scheduled_at) - count(DISTINCT scheduled_at) FILTER (loads) AS hours_lost,
       max(scheduled_at) FILTER (loads) AS last_loaded_hour
FROM judged
GROUP BY ALL
