-- Stations that report but are not listed.
SELECT station_id, count(*) AS snapshots, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       EXISTS (SELECT 1 FROM station_versions v WHERE v.station_id = s.station_id) AS in_history
FROM station_status s
ANTI JOIN station_information USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id
