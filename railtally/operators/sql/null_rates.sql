SELECT 'id' AS column_name, round(100.0 * count(*) FILTER (WHERE id IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'station_name' AS column_name, round(100.0 * count(*) FILTER (WHERE station_name IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'xml_station_name' AS column_name, round(100.0 * count(*) FILTER (WHERE xml_station_name IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'eva' AS column_name, round(100.0 * count(*) FILTER (WHERE eva IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'train_number' AS column_name, round(100.0 * count(*) FILTER (WHERE train_number IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'line_number' AS column_name, round(100.0 * count(*) FILTER (WHERE line_number IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'final_destination_station' AS column_name, round(100.0 * count(*) FILTER (WHERE final_destination_station IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'delay_in_min' AS column_name, round(100.0 * count(*) FILTER (WHERE delay_in_min IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'time' AS column_name, round(100.0 * count(*) FILTER (WHERE time IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'arrival_is_canceled' AS column_name, round(100.0 * count(*) FILTER (WHERE arrival_is_canceled IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'departure_is_canceled' AS column_name, round(100.0 * count(*) FILTER (WHERE departure_is_canceled IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'train_type' AS column_name, round(100.0 * count(*) FILTER (WHERE train_type IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'is_additional_stop' AS column_name, round(100.0 * count(*) FILTER (WHERE is_additional_stop IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'is_replacement_train' AS column_name, round(100.0 * count(*) FILTER (WHERE is_replacement_train IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'replaced_train_number' AS column_name, round(100.0 * count(*) FILTER (WHERE replaced_train_number IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'train_line_ride_id' AS column_name, round(100.0 * count(*) FILTER (WHERE train_line_ride_id IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'train_line_station_num' AS column_name, round(100.0 * count(*) FILTER (WHERE train_line_station_num IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'arrival_planned_time' AS column_name, round(100.0 * count(*) FILTER (WHERE arrival_planned_time IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'arrival_change_time' AS column_name, round(100.0 * count(*) FILTER (WHERE arrival_change_time IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'departure_planned_time' AS column_name, round(100.0 * count(*) FILTER (WHERE departure_planned_time IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
UNION ALL
SELECT 'departure_change_time' AS column_name, round(100.0 * count(*) FILTER (WHERE departure_change_time IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM stop_history
