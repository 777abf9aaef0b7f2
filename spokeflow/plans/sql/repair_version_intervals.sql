-- One version per station and start, each ending where the next begins, with the status rows that it then covers.
WITH kept AS (
    SELECT *
    FROM station_versions
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY capacity DESC, name DESC, valid_to DESC NULLS FIRST, scd_id
    ) = 1
),
mended AS (
    SELECT station_id, valid_from, scd_id, name, capacity, valid_to AS old_valid_to,
           lead(valid_from) OVER in_order AS valid_to,
           CASE WHEN row_number() OVER in_order = 1 THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS since
    FROM kept
    WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from)
)
SELECT mended.* EXCLUDE (since), count(s.ingested_at) AS facts
FROM mended
LEFT JOIN station_status s ON s.station_id = mended.station_id
    AND s.ingested_at >= since AND s.ingested_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
