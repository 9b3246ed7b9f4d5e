SELECT stop_key, r.eva AS eva, r.planned_arrival AS planned_arrival, r.fetched_at AS settled_fetched_at,
    CAST(date_diff('minute', date_trunc('minute', r.planned_arrival), date_trunc('minute', r.changed_arrival)) AS INTEGER) AS settled_delay_min,
    coalesce(r.arrival_cancelled, false) AS cancelled
FROM (SELECT stop_key, min({'fetched_at': fetched_at, 'eva': eva, 'changed_arrival': changed_arrival,
                            'arrival_cancelled': arrival_cancelled, 'planned_arrival': planned_arrival}) AS r
      FROM feed_snapshots
      WHERE planned_arrival IS NOT NULL AND fetched_at > coalesce(changed_arrival, planned_arrival)
      GROUP BY stop_key)
