SELECT log_file, min(CAST(substr(fetched_at, 1, 19) AS TIMESTAMP)) AS run_started, count(*) AS calls,
    count(*) FILTER (WHERE status = 200) AS ok_calls, count(*) FILTER (WHERE status = 404) AS not_found_calls,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 404)) AS failed_calls,
    count(*) FILTER (WHERE file IS NOT NULL) AS stored_calls,
    CAST(coalesce(sum(bytes) FILTER (WHERE file IS NOT NULL), 0) AS BIGINT) AS bytes_stored,
    CAST(coalesce(sum(gz_bytes) FILTER (WHERE file IS NOT NULL), 0) AS BIGINT) AS gz_bytes_stored,
    sum(seconds) AS seconds_total
FROM (SELECT DISTINCT ON (log_file, url_path) * FROM call_log)
GROUP BY log_file
