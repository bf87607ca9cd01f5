-- Object-log rows of the latest successful run of each slice.
SELECT o.* FROM ingest_objects o
WHERE o.status = 'success' AND EXISTS (
  SELECT 1 FROM ({{upsert_latest_objects}}) p
  WHERE p.source = o.source AND p.dataset = o.dataset AND p.year = o.year
    AND p.round IS NOT DISTINCT FROM o.round
    AND p.session_type IS NOT DISTINCT FROM o.session_type
    AND p.latest_ingest_run_id = o.run_id)
