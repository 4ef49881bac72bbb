-- Every sample with heart rate backfilled from the watch where the activity has none.
-- uses: activity_streams, nearest_watch_reading
SELECT s.subject_id, s.activity_id, s.sample_index, s.time_offset_sec,
  coalesce(CAST(s.heartrate AS DOUBLE), n.heartrate_aw) AS heartrate,
  CASE WHEN s.heartrate IS NOT NULL THEN 'strava' WHEN n.heartrate_aw IS NOT NULL THEN 'apple_watch_backfill' END AS hr_source,
  CASE WHEN s.heartrate IS NULL AND n.heartrate_aw IS NOT NULL THEN n.gap_sec END AS backfill_gap_sec,
  s.cadence_spm, s.velocity_mps, s.altitude_m, s.grade_pct, s.distance_m, s.is_moving, s.latitude, s.longitude
FROM activity_streams s
LEFT JOIN nearest_watch_reading n ON n.subject_id = s.subject_id AND n.activity_id = s.activity_id AND n.sample_index = s.sample_index
