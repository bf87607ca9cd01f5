-- Laps usable for pace: not out-laps, not pit laps, not started under a safety car.
WITH l AS ({{_cur_laps}}),
p AS (SELECT DISTINCT session_key, driver_number, lap_number FROM raw_pit
      QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1),
rc AS (
  SELECT session_key, date AS t,
         md5(concat_ws('-', coalesce(CAST(session_key AS VARCHAR), '<null>'),
                            coalesce(strftime(timezone('UTC', date), '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
                            coalesce(CAST(driver_number AS VARCHAR), '<null>'),
                            coalesce(category, '<null>'), coalesce(message, '<null>'))) AS rid,
         CASE WHEN upper(message) LIKE '%DEPLOYED%' THEN 1
              WHEN upper(message) LIKE '%IN THIS LAP%' OR upper(message) LIKE '%ENDING%' THEN -1
              ELSE 0 END AS kind
  FROM (SELECT * FROM raw_race_control
        QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
  WHERE lower(category) = 'safetycar' AND date IS NOT NULL AND message IS NOT NULL),
ev AS (SELECT * FROM rc WHERE kind <> 0),
opens AS (
  SELECT e.session_key, e.t AS start_t,
         (SELECT min(c.t) FROM ev c WHERE c.session_key = e.session_key AND c.kind = -1
            AND (c.t > e.t OR (c.t = e.t AND c.kind > e.kind)
                 OR (c.t = e.t AND c.kind = e.kind AND c.rid > e.rid))) AS end_t,
         lag(e.kind) OVER (PARTITION BY e.session_key ORDER BY e.t, e.kind, e.rid) AS prev_kind,
         e.kind
  FROM ev e),
periods AS (SELECT session_key, start_t, end_t FROM opens
            WHERE kind = 1 AND (prev_kind IS NULL OR prev_kind = -1))
SELECT md5(concat_ws('-', CAST(l.session_key AS VARCHAR), CAST(l.driver_number AS VARCHAR),
                          CAST(l.lap_number AS VARCHAR))) AS lap_id,
       l.session_key, l.driver_number, l.lap_number,
       NOT (coalesce(l.is_pit_out_lap, false)
            OR EXISTS (SELECT 1 FROM p WHERE p.session_key = l.session_key
                         AND p.driver_number = l.driver_number AND p.lap_number = l.lap_number)
            OR EXISTS (SELECT 1 FROM periods s WHERE s.session_key = l.session_key
                         AND l.date_start >= s.start_t
                         AND (s.end_t IS NULL OR l.date_start <= s.end_t))) AS is_accurate
FROM l
