-- How much has been collected.
SELECT count(DISTINCT ingested_at) AS runs, count(DISTINCT station_id) AS stations, count(*) AS snapshots,
       min(ingested_at) AS first_run, max(ingested_at) AS last_run,
       (max(local_date) - min(local_date))::INTEGER AS n_days, count(DISTINCT local_date) AS days_with_data
FROM (SELECT *, (ingested_at AT TIME ZONE 'Europe/Paris')::DATE AS local_date FROM station_status)
