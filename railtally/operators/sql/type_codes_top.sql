SELECT CAST(row_number() OVER (ORDER BY rows DESC, code) AS INTEGER) AS rank, code, train_group, rows
FROM (
    SELECT coalesce(nullif(trim(s.train_type), ''), '(blank)') AS code, coalesce(m.train_group, 'Other') AS train_group, count(*) AS rows
    FROM stop_history s LEFT JOIN train_type_map m ON nullif(trim(s.train_type), '') = m.train_type
    GROUP BY ALL
)
QUALIFY rank <= 40
