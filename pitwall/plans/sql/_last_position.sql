-- Latest current position sample per session and driver, ties to the lowest.
SELECT session_key, driver_number, position FROM (
  SELECT * FROM raw_position
  QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
                           ORDER BY date DESC, position ASC) = 1
