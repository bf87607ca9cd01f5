-- Season counts of meetings, cancellations and rounds, with the date span.
WITH m AS (SELECT * FROM raw_meetings
           QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
SELECT year AS season_year,
       count(DISTINCT meeting_key) AS meetings,
       count(DISTINCT CASE WHEN is_cancelled THEN meeting_key END) AS cancelled_meetings,
       count(DISTINCT meeting_key)
         - count(DISTINCT CASE WHEN is_cancelled THEN meeting_key END) AS rounds,
       min(date_start) AS season_start, max(date_end) AS season_end
FROM m WHERE year IS NOT NULL
GROUP BY year
