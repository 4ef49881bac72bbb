-- One summary row per eligible run from its moving samples.
-- uses: run_samples
SELECT subject_id, activity_id, any_value(local_date) AS local_date, any_value(sport_type) AS sport_type,
  CAST(count(*) AS BIGINT) AS moving_samples, CAST(count(heartrate) AS BIGINT) AS hr_samples,
  avg(heartrate) AS avg_heartrate, max(heartrate) AS max_heartrate, avg(velocity_mps) AS avg_velocity_mps,
  max(velocity_mps) AS max_velocity_mps, CAST(max(time_offset_sec) - min(time_offset_sec) AS BIGINT) AS moving_span_sec
FROM run_samples GROUP BY 1, 2
