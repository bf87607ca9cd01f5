-- Running season points per driver in race start order.
WITH r AS (SELECT * FROM ({{fct_race_results}})),
s AS (SELECT session_key, date_start FROM ({{_cur_sessions}}))
SELECT r.year, r.driver_number, r.session_key, s.date_start AS session_start, r.points,
       row_number() OVER w AS race_number,
       sum(r.points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM r LEFT JOIN s ON s.session_key = r.session_key
WINDOW w AS (PARTITION BY r.year, r.driver_number
             ORDER BY s.date_start ASC NULLS LAST, r.session_key ASC)
