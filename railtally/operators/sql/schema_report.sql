SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                     ELSE lower(column_type) END AS data_type,
    false AS is_missing
FROM (DESCRIBE stop_history)
UNION ALL
SELECT e, NULL, true
FROM unnest(['station_name', 'xml_station_name', 'eva', 'train_number', 'line_number',
             'final_destination_station', 'delay_in_min', 'time', 'arrival_is_canceled',
             'departure_is_canceled', 'train_type', 'is_additional_stop', 'is_replacement_train',
             'replaced_train_number', 'train_line_ride_id', 'train_line_station_num',
             'arrival_planned_time', 'arrival_change_time', 'departure_planned_time',
             'departure_change_time', 'id']) t(e)
WHERE e NOT IN (SELECT column_name FROM (DESCRIBE stop_history))
