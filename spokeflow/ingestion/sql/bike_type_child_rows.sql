-- One row per element of each status row's list of bike types.
SELECT station_id, ingested_at, (generate_subscripts(num_bikes_available_types, 1) - 1)::INTEGER AS list_index,
       unnest(num_bikes_available_types).mechanical AS mechanical, unnest(num_bikes_available_types).ebike AS ebike
FROM station_status
