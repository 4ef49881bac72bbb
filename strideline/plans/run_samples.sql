-- Moving samples of eligible runs with their run's metadata.
-- uses: eligible_runs, streams_with_hr
SELECT e.*, s.sample_index, s.time_offset_sec, e.start_date + to_seconds(s.time_offset_sec) AS sample_ts_utc,
  s.heartrate, s.cadence_spm, s.velocity_mps, s.altitude_m, s.grade_pct, s.distance_m, s.latitude, s.longitude,
  s.backfill_gap_sec
FROM eligible_runs e JOIN streams_with_hr s ON s.subject_id = e.subject_id AND s.activity_id = e.activity_id
WHERE s.is_moving
