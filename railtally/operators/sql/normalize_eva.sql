SELECT DISTINCT eva AS source_eva,
    CASE WHEN length(eva) = 8 AND starts_with(eva, '08') THEN substr(eva, 2) ELSE eva END AS eva
FROM stop_history WHERE eva IS NOT NULL
