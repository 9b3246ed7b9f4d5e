SELECT CAST(m AS DATE) AS month FROM (
    SELECT unnest(generate_series(CAST(min(x) || '-01' AS DATE), CAST(max(x) || '-01' AS DATE), INTERVAL 1 MONTH)) AS m
    FROM (SELECT nullif(regexp_extract(source_file, '(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$', 1), '') AS x FROM stop_history))
