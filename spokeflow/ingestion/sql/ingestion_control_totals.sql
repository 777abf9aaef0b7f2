-- The sizes of the raw tables, and the bikes of the latest run.
SELECT (SELECT count(*) FROM station_information) AS known_stations,
       (SELECT count(*) FROM station_status) AS status_rows,
       (SELECT max(ingested_at) FROM station_status) AS last_run,
       (SELECT sum(num_bikes_available)::BIGINT
        FROM station_status
        WHERE ingested_at = (SELECT max(ingested_at) FROM station_status)) AS bikes_last_run,
       count(*) AS weather_rows, min(time) AS min_time, max(time) AS max_time
FROM weather
