-- The correlation of bikes with each measure over all snapshots.
WITH forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
),
mart AS (
    SELECT s.station_id, s.ingested_at, s.num_bikes_available, f.temperature_2m, f.precipitation
    FROM station_status s
    LEFT JOIN forecast f ON f.time = time_bucket(INTERVAL 1 HOUR, s.ingested_at)
),
pairs AS (
    SELECT 'temperature_2m' AS variable, temperature_2m AS x, num_bikes_available AS y FROM mart
    UNION ALL
    SELECT 'precipitation', precipitation, num_bikes_available FROM mart
)
SELECT v.variable, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (VALUES ('temperature_2m'), ('precipitation')) AS v (variable)
LEFT JOIN pairs p ON p.variable = v.variable AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
