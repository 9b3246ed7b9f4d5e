SELECT count(*) FILTER (WHERE arrival_change_time IS NOT NULL AND arrival_planned_time IS NULL) AS arrival_change_without_plan,
    count(*) FILTER (WHERE departure_change_time IS NOT NULL AND departure_planned_time IS NULL) AS departure_change_without_plan
FROM stop_history
