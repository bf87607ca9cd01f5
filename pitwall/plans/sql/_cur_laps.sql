-- Current lap rows.
SELECT * FROM raw_laps
QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1
