-- Each station's fit, from the correlations of its level (y), temperature (t) and rain (p).
WITH levels AS (
    SELECT station_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour, avg(num_bikes_available) AS level
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
),
cases AS (
    SELECT station_id, level AS y, temperature_2m AS t, precipitation AS p
    FROM levels
    JOIN forecast ON time = snapshot_hour
    WHERE t IS NOT NULL AND p IS NOT NULL
),
moments AS (
    SELECT station_id, count(*) AS cases, avg(y) AS mean_y, avg(t) AS mean_t, avg(p) AS mean_p,
           stddev_pop(y) AS sd_y, stddev_pop(t) AS sd_t, stddev_pop(p) AS sd_p, min(y) < max(y) AS level_varies,
           if(level_varies, corr(y, t), 0) AS yt, if(level_varies, corr(y, p), 0) AS yp,
           if(min(t) < max(t) AND min(p) < max(p) AND 1 - corr(t, p) ** 2 > 1e-9, corr(t, p), NULL) AS tp
    FROM cases
    GROUP BY station_id
    HAVING count(*) >= 24
),
standardized AS (
    SELECT *, (yt - yp * tp) / (1 - tp ** 2) AS beta_t, (yp - yt * tp) / (1 - tp ** 2) AS beta_p,
           beta_t * sd_y / sd_t AS temperature_coef, beta_p * sd_y / sd_p AS precipitation_coef
    FROM moments
)
SELECT station_id, cases, mean_y - temperature_coef * mean_t - precipitation_coef * mean_p AS intercept,
       temperature_coef, precipitation_coef, if(level_varies, beta_t * yt + beta_p * yp, NULL) AS r2
FROM standardized
