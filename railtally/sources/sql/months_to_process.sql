SELECT DISTINCT regexp_extract(source_file, '(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$', 1) AS month
FROM stop_history WHERE regexp_matches(source_file, '(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$')
