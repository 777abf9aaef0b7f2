-- Each station's hours per local day, by the worst service state reported in them.
WITH hours AS (
    SELECT station_id, epoch_us(ingested_at) // 3600000000 AS hour,
           min(timezone('Europe/Paris', ingested_at))::DATE AS local_date,
           CASE WHEN bool_or(is_installed IS false) THEN 'not_installed'
                WHEN bool_or(is_renting IS false) THEN 'not_renting'
                WHEN bool_or(is_installed AND is_renting) THEN 'in_service' END AS state
    FROM station_status
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, local_date, count(*) AS hours_reported,
       count(*) FILTER (state = 'in_service') AS hours_in_service,
       count(*) FILTER (state = 'not_renting') AS hours_not_renting,
       count(*) FILTER (state = 'not_installed') AS hours_not_installed,
       count(*) FILTER (state = 'in_service') / nullif(count(state), 0) AS uptime
FROM hours
GROUP BY ALL
