SELECT ride_id, min(p) AS session_start, max(p) AS session_end, count(*) AS stops
FROM (SELECT *, sum(brk) OVER (PARTITION BY ride_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
      FROM (SELECT train_line_ride_id AS ride_id, coalesce(departure_planned_time, arrival_planned_time) AS p,
                   CASE WHEN coalesce(departure_planned_time, arrival_planned_time)
                             > lag(coalesce(departure_planned_time, arrival_planned_time)) OVER (PARTITION BY train_line_ride_id ORDER BY coalesce(departure_planned_time, arrival_planned_time)) + INTERVAL 6 HOUR
                        THEN 1 ELSE 0 END AS brk
            FROM stop_history WHERE train_line_ride_id IS NOT NULL AND coalesce(departure_planned_time, arrival_planned_time) IS NOT NULL))
GROUP BY ride_id, s
