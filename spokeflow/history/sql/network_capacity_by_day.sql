-- The newest version of each station in force at each UTC midnight, totalled.
WITH midnights AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-10-19', TIMESTAMP '2027-01-02', INTERVAL 1 DAY)) AS utc
),
in_force AS (
    SELECT utc, station_id, capacity
    FROM midnights
    JOIN station_versions
      ON valid_from <= utc AT TIME ZONE 'UTC' AND utc AT TIME ZONE 'UTC' < coalesce(valid_to, 'infinity')
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY utc, station_id ORDER BY valid_from DESC, capacity DESC NULLS LAST) = 1
)
SELECT utc::DATE AS as_of, count(station_id) AS stations, coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(station_id) - count(capacity) AS unknown_capacity
FROM midnights
LEFT JOIN in_force USING (utc)
GROUP BY ALL
