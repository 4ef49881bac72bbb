-- Daily workout totals and the day's sport types in start order.
-- uses: stage_activities
SELECT subject_id, activity_date, CAST(count(*) AS BIGINT) AS workout_count,
  sum(distance_meters) AS total_distance_meters, sum(kilojoules) AS total_kilojoules,
  CAST(sum(elapsed_time) AS BIGINT) AS total_elapsed_time, sum(elevation_gain) AS total_elevation_gain,
  string_agg(sport_type, ', ' ORDER BY start_date, id) AS sport_types
FROM stage_activities GROUP BY 1, 2
