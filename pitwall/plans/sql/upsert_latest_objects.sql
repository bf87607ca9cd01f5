-- Latest successful object per slice; stored key from the first landing.
WITH ok AS (
  SELECT *, coalesce(round, -1) AS r_, coalesce(session_type, '') AS s_
  FROM ingest_objects WHERE status = 'success'),
last AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY source, dataset, year, r_, s_
                             ORDER BY logged_at DESC, run_id DESC, uri DESC) = 1),
first AS (
  SELECT source, dataset, year, r_, s_, round, session_type FROM ok
  QUALIFY row_number() OVER (PARTITION BY source, dataset, year, r_, s_
                             ORDER BY logged_at ASC, run_id ASC, uri ASC) = 1)
SELECT last.source, last.dataset, last.year, first.round, first.session_type,
       last.run_id AS latest_ingest_run_id, last.uri, last.row_count, last.checksum,
       last.logged_at AS updated_at
FROM last JOIN first ON first.source = last.source AND first.dataset = last.dataset
                    AND first.year = last.year AND first.r_ = last.r_ AND first.s_ = last.s_
