SELECT count(*) AS pages, max(total) FILTER (WHERE page_offset = 0) AS reported_total,
    CAST(sum(coalesce(len(result), 0)) AS BIGINT) AS listed_stations,
    count(*) FILTER (WHERE coalesce(len(result), 0) = 0) AS empty_pages,
    coalesce(CAST(sum(coalesce(len(result), 0)) AS BIGINT) = max(total) FILTER (WHERE page_offset = 0)
             AND count(*) FILTER (WHERE coalesce(len(result), 0) = 0) = 0, false) AS is_complete
FROM station_pages
