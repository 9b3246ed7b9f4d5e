-- needs: station_map
SELECT * FROM dir_codes
