SELECT newest_month, month_end, DATE '2027-02-15' > month_end + INTERVAL 40 DAY AS is_stale
FROM (SELECT newest_month, CAST(last_day(CAST(newest_month || '-01' AS DATE)) AS DATE) AS month_end
      FROM (SELECT max(nullif(regexp_extract(source_file, '(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$', 1), '')) AS newest_month FROM stop_history))
