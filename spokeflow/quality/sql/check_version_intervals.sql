-- Versions that do not start where the earlier ones end.
WITH reach AS (
    SELECT *, max(coalesce(valid_to, 'infinity')) OVER (
        PARTITION BY station_id ORDER BY valid_from, valid_to NULLS LAST, scd_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM station_versions
    WHERE station_id IS NOT NULL
)
SELECT station_id, scd_id, valid_from, nullif(covered, 'infinity') AS covered_until,
       if(covered > valid_from, 'overlap', 'gap') AS issue
FROM reach
WHERE covered <> valid_from
