-- The listed bike types, totalled per local day.
WITH totals AS (
    SELECT (ingested_at AT TIME ZONE 'Europe/Paris')::DATE AS local_date, num_bikes_available,
           coalesce(list_sum([kind.mechanical FOR kind IN num_bikes_available_types]), 0) AS m,
           coalesce(list_sum([kind.ebike FOR kind IN num_bikes_available_types]), 0) AS e
    FROM station_status
    WHERE len(num_bikes_available_types) > 0
)
SELECT local_date, count(*) AS snapshots, sum(m)::BIGINT AS mechanical, sum(e)::BIGINT AS ebike,
       sum(e) / nullif(sum(m + e), 0) AS ebike_share, count(*) FILTER (num_bikes_available <> m + e) AS mismatches
FROM totals
GROUP BY ALL
