-- Live and finished flags of current sessions one hour after the newest start.
WITH t AS (SELECT max(date_start) + INTERVAL 1 HOUR AS as_of FROM raw_sessions)
SELECT session_key, date_start, date_end,
       coalesce(date_start - INTERVAL 35 MINUTE <= t.as_of
                AND t.as_of <= date_start + INTERVAL 4 HOUR, false) AS is_live,
       coalesce(t.as_of >= date_end + INTERVAL 30 MINUTE, false) AS is_finished
FROM (SELECT * FROM raw_sessions
      QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1), t
