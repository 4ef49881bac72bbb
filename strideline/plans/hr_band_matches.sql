-- Watch readings within five seconds either side of each backfill sample's UTC time.
-- uses: activity_streams, needs_backfill, stage_activities
WITH t AS (
  SELECT s.subject_id, s.activity_id, s.sample_index, a.start_date + to_seconds(s.time_offset_sec) AS sample_ts_utc
  FROM activity_streams s
  JOIN needs_backfill nb ON nb.subject_id = s.subject_id AND nb.activity_id = s.activity_id
  JOIN stage_activities a ON a.subject_id = s.subject_id AND a.id = s.activity_id
), r AS (
  SELECT subject_id, start_date + INTERVAL 5 HOUR AS reading_ts_utc, heart_rate FROM raw_heart_rate
  WHERE suffix(source, 'Apple' || chr(160) || 'Watch')
)
SELECT t.subject_id, t.activity_id, t.sample_index, t.sample_ts_utc, r.reading_ts_utc, r.heart_rate,
  CAST(abs(date_diff('second', date_trunc('second', t.sample_ts_utc), date_trunc('second', r.reading_ts_utc))) AS BIGINT) AS gap_sec
FROM t JOIN r ON r.subject_id = t.subject_id
  AND r.reading_ts_utc BETWEEN t.sample_ts_utc - INTERVAL 5 SECOND AND t.sample_ts_utc + INTERVAL 5 SECOND
