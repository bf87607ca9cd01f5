-- One current row per session_key: highest _id per _key, then per session_key.
SELECT * FROM (
  SELECT * FROM raw_sessions
  QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY _id DESC, _key DESC) = 1
