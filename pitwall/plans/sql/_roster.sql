-- One current roster row per session and driver (highest _id).
SELECT session_key, driver_number, full_name, name_acronym, team_name FROM (
  SELECT * FROM raw_drivers
  QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
WHERE driver_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
                           ORDER BY _id DESC, _key DESC) = 1
