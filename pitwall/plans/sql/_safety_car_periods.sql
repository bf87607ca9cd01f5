-- Safety-car periods of each session; an open one has no end.
WITH rc AS (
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
ev AS (SELECT * FROM rc WHERE kind <> 0)
SELECT session_key, start_t, end_t FROM (
  SELECT e.session_key, e.t AS start_t, e.kind,
         min(CASE WHEN e.kind = -1 THEN e.t END) OVER (
           PARTITION BY e.session_key ORDER BY e.t, e.kind, e.rid
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_t,
         lag(e.kind) OVER (PARTITION BY e.session_key ORDER BY e.t, e.kind, e.rid) AS prev_kind
  FROM ev e)
WHERE kind = 1 AND (prev_kind IS NULL OR prev_kind = -1)
