-- needs: station_map
SELECT count(*) AS total_codes, count(m.eva) AS mapped_codes, count(*) - count(m.eva) AS unmapped_codes
FROM (SELECT DISTINCT CASE WHEN length(eva) = 8 AND starts_with(eva, '08') THEN substr(eva, 2) ELSE eva END AS code
      FROM stop_history WHERE eva IS NOT NULL) c
LEFT JOIN station_map m ON c.code = m.eva
