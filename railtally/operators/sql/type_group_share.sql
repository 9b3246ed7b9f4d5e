SELECT train_group, rows, round(100.0 * rows / sum(rows) OVER (), 2)::DOUBLE AS pct
FROM (
    SELECT coalesce(m.train_group, 'Other') AS train_group, count(*) AS rows
    FROM stop_history s LEFT JOIN train_type_map m ON nullif(trim(s.train_type), '') = m.train_type
    GROUP BY ALL
)
