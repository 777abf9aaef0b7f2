-- The last address given for each feed name in each discovery document.
WITH discovery_responses AS (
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
)
SELECT attempt_id, entry ->> 'name' AS feed_name, source_id, language, entry ->> 'url' AS url
FROM entries
WHERE feed_name IS NOT NULL AND url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attempt_id, feed_name ORDER BY place DESC) = 1
