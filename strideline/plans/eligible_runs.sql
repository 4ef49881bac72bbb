-- Runs fit for analysis.
-- uses: stage_activities, activity_coverage
SELECT a.subject_id, a.id AS activity_id, a.name AS activity_name, a.sport_type, a.start_date, a.start_date_local,
  CAST(a.start_date_local AS DATE) AS local_date, a.elapsed_time, a.distance_meters, a.device_name,
  c.first_lat, c.first_lon, c.hr_source, c.n_hr_samples, c.n_gps_samples
FROM stage_activities a JOIN activity_coverage c ON c.subject_id = a.subject_id AND c.activity_id = a.id
WHERE a.sport_type IN ('Run', 'TrailRun', 'VirtualRun') AND a.elapsed_time >= 300 AND a.distance_meters > 0
  AND c.n_hr_samples > 0 AND c.n_gps_samples > 0
