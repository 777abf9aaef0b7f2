-- One row per element of each station's list of rental methods.
SELECT station_id, (generate_subscripts(rental_methods, 1) - 1)::INTEGER AS list_index,
       unnest(rental_methods) AS rental_method
FROM station_information
