-- needs: station_map
SELECT * FROM station_map
