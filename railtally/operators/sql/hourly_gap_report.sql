WITH rows_ AS (
    SELECT date_trunc('hour', coalesce(arrival_planned_time, departure_planned_time)) AS h,
        count(*) AS n, count(delay_in_min) AS with_delay,
        count(*) FILTER (WHERE arrival_change_time IS NOT NULL OR departure_change_time IS NOT NULL) AS with_change
    FROM stop_history
    WHERE coalesce(arrival_planned_time, departure_planned_time) IS NOT NULL AND train_type <> 'Bus'
      AND nullif(trim(train_type), '') IS NOT NULL
    GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM rows_
), full_ AS (
    SELECT s.h, coalesce(r.n, 0) AS n, r.with_delay / r.n AS ds, r.with_change / r.n AS cs
    FROM spine s LEFT JOIN rows_ r USING (h)
), med AS (
    SELECT *, median(ds) OVER (PARTITION BY date_trunc('month', h)) AS md,
              median(cs) OVER (PARTITION BY date_trunc('month', h)) AS mc
    FROM full_
)
SELECT h AS hour, CAST(n AS BIGINT) AS rows, round(ds * 100.0, 1)::DOUBLE AS delay_pct, round(cs * 100.0, 1)::DOUBLE AS change_time_pct
FROM med WHERE n = 0 OR ds < 0.5 * md OR cs < 0.5 * mc
