SELECT nullif(regexp_extract(source_file, '(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$', 1), '') AS month, count(*) AS rows
FROM stop_history GROUP BY 1
