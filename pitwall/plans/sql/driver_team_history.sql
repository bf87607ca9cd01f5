-- Runs of successive sessions of a driver with one team.
WITH r AS ({{_roster}}), s AS ({{_cur_sessions}}),
e AS (
  SELECT r.driver_number, lower(trim(r.team_name)) AS team_name, s.date_start, s.session_key
  FROM r JOIN s ON s.session_key = r.session_key
  WHERE trim(r.team_name) <> '' AND s.date_start IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY date_start, session_key)
          - row_number() OVER (PARTITION BY driver_number, team_name
                               ORDER BY date_start, session_key) AS island
  FROM e),
g AS (
  SELECT driver_number, team_name, min((date_start, session_key)) AS first, count(*) AS sessions
  FROM n GROUP BY driver_number, team_name, island)
SELECT driver_number, row_number() OVER w AS spell_number, team_name,
       first[1] AS valid_from, lead(first[1]) OVER w AS valid_to, sessions
FROM g WINDOW w AS (PARTITION BY driver_number ORDER BY first)
