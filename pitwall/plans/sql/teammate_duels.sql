-- Teammate duels with qualifying wins and points advantage.
WITH r AS (SELECT * FROM ({{fct_race_results}})
           WHERE team_name IS NOT NULL AND finish_position IS NOT NULL),
q AS (SELECT * FROM ({{fct_qualifying}}) WHERE session_type = 'Qualifying'),
mq AS (SELECT meeting_key, max(session_key) AS qs FROM q GROUP BY meeting_key),
pairs AS (
  SELECT a.year, a.team_name, a.driver_number AS d1, a.driver_name AS n1,
         b.driver_number AS d2, b.driver_name AS n2,
         a.finish_position AS f1, b.finish_position AS f2,
         a.points - b.points AS adv, q1.qualifying_position AS q1,
         q2.qualifying_position AS q2
  FROM r a JOIN r b ON a.session_key = b.session_key AND a.team_name = b.team_name
                   AND a.driver_number < b.driver_number
  LEFT JOIN mq ON mq.meeting_key = a.meeting_key
  LEFT JOIN q q1 ON q1.session_key = mq.qs AND q1.driver_number = a.driver_number
  LEFT JOIN q q2 ON q2.session_key = mq.qs AND q2.driver_number = b.driver_number)
SELECT year, team_name, d1 AS driver_1_number, n1 AS driver_1_name,
       d2 AS driver_2_number, n2 AS driver_2_name, count(*) AS races_together,
       count(*) FILTER (WHERE f1 < f2) AS driver_1_ahead_count,
       count(*) FILTER (WHERE NOT (f1 < f2)) AS driver_2_ahead_count,
       count(*) FILTER (WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q1 < q2) AS driver_1_qualifying_wins,
       count(*) FILTER (WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q2 < q1) AS driver_2_qualifying_wins,
       sum(adv) AS driver_1_points_advantage
FROM pairs
GROUP BY year, team_name, d1, n1, d2, n2
