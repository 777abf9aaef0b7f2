-- For each empty reading, the closest stocked station of the same run within a kilometre.
WITH readings AS (
    SELECT station_id, ingested_at, min(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
positions AS (
    SELECT station_id, lat, lon
    FROM station_information
    WHERE station_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
),
distances AS (
    SELECT a.station_id, b.station_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS metres
    FROM positions a
    JOIN positions b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.station_id <> b.station_id
),
nearest AS (
    SELECT e.station_id, e.ingested_at, d.other_id, d.metres, s.bikes
    FROM readings e
    JOIN distances d ON d.station_id = e.station_id AND d.metres <= 1000
    JOIN readings s ON s.station_id = d.other_id AND s.ingested_at = e.ingested_at
    WHERE e.bikes = 0 AND s.bikes > 0
    QUALIFY row_number() OVER (PARTITION BY e.station_id, e.ingested_at ORDER BY d.metres, d.other_id) = 1
)
SELECT station_id, ingested_at, n.other_id AS nearest_id, n.metres AS distance_m, n.bikes AS nearest_bikes
FROM readings r
JOIN positions USING (station_id)
LEFT JOIN nearest n USING (station_id, ingested_at)
WHERE r.bikes = 0
