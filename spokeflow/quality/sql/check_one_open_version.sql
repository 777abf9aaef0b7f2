-- Stations with several open rows.
SELECT station_id, count(*) FILTER (valid_to IS NULL) AS nb_lignes_courantes
FROM station_versions
GROUP BY ALL
HAVING nb_lignes_courantes > 1
