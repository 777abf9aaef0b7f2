-- Each station's newest row, with its name and capacity.
WITH newest AS (
    SELECT station_id, ingested_at, num_bikes_available, num_docks_available, is_installed, is_renting
    FROM station_status
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY ingested_at DESC, num_bikes_available NULLS LAST, num_docks_available NULLS LAST,
                 is_installed NULLS LAST, is_renting NULLS LAST
    ) = 1
),
details AS (
    SELECT station_id, name, capacity
    FROM station_information
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY capacity DESC NULLS LAST, name NULLS LAST) = 1
)
SELECT * FROM newest LEFT JOIN details USING (station_id)
