-- needs: station_map
SELECT eva AS station_key, station_name, federal_state, longitude, latitude, category, mapping_source
FROM station_map
