SELECT id AS stop_event_id,
    CAST(date_diff('minute', date_trunc('minute', arrival_planned_time), date_trunc('minute', arrival_change_time)) AS INTEGER) AS arrival_delay_min,
    CAST(date_diff('minute', date_trunc('minute', departure_planned_time), date_trunc('minute', departure_change_time)) AS INTEGER) AS departure_delay_min
FROM stop_history
