-- needs: station_map
SELECT DISTINCT 'duplicate_eva' AS kind, c.eva, c.station_name
FROM dir_codes c JOIN dir_listed l USING (eva) WHERE l.listings > 1
UNION
SELECT DISTINCT 'missing_state', eva, station_name FROM dir_codes WHERE nullif(trim(federal_state), '') IS NULL
UNION
SELECT DISTINCT 'no_eva', CAST(NULL AS VARCHAR), station_name FROM dir_stations WHERE coalesce(len(eva_numbers), 0) = 0
