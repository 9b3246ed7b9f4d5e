-- needs: station_map
SELECT s.line_number, count(*) AS stops, count(DISTINCT m.eva) AS stations
FROM stop_history s
JOIN station_map m ON m.eva = CASE WHEN length(s.eva) = 8 AND starts_with(s.eva, '08') THEN substr(s.eva, 2) ELSE s.eva END
WHERE m.federal_state = 'Hafenstadt' AND s.train_type = 'S' AND s.line_number IS NOT NULL AND s.line_number <> 'S0'
GROUP BY s.line_number
