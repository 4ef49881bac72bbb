-- Run-type activities with no telemetry rows yet, oldest first per subject.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC, raw_json DESC) AS rn
    FROM raw_activities) WHERE rn = 1
), p AS (
  SELECT a.subject_id, a.id AS activity_id, a.start_date FROM a
  WHERE a.sport_type IN ('Run', 'TrailRun', 'VirtualRun')
    AND NOT EXISTS (SELECT 1 FROM raw_streams s WHERE s.subject_id = a.subject_id AND s.activity_id = a.id)
)
SELECT subject_id, activity_id, start_date,
  CAST(row_number() OVER (PARTITION BY subject_id ORDER BY start_date, activity_id) AS INTEGER) AS fetch_rank
FROM p
