-- The daily mart: main-sleep spine, watch heart rate, forward-filled body composition, workout totals.
-- uses: stage_sleep, daily_heart_rate, daily_body_composition, daily_activity_totals
WITH spine AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, sleep_date
                                 ORDER BY total_sleep_duration DESC NULLS LAST, bedtime_start ASC NULLS LAST, id ASC) AS rn
    FROM stage_sleep WHERE sleep_type = 'long_sleep') WHERE rn = 1
), joined AS (
  SELECT s.subject_id, s.sleep_date AS activity_date, s.sleep_type, s.readiness_score, s.hrv_balance, s.average_hrv,
    s.average_heart_rate AS oura_avg_heart_rate, s.lowest_heart_rate, s.total_sleep_duration, s.deep_sleep_duration,
    s.rem_sleep_duration, s.light_sleep_duration, s.efficiency AS sleep_efficiency, s.bedtime_start, s.bedtime_end,
    h.avg_heart_rate AS apple_avg_heart_rate, h.max_heart_rate, h.min_heart_rate, h.hr_reading_count,
    b.weight_kg, b.body_fat_pct, b.lean_body_mass_kg, b.bmi,
    a.workout_count, a.total_distance_meters, a.total_kilojoules, a.total_elapsed_time, a.total_elevation_gain, a.sport_types
  FROM spine s
  LEFT JOIN daily_heart_rate h ON h.subject_id = s.subject_id AND h.activity_date = s.sleep_date
  LEFT JOIN daily_body_composition b ON b.subject_id = s.subject_id AND b.activity_date = s.sleep_date
  LEFT JOIN daily_activity_totals a ON a.subject_id = s.subject_id AND a.activity_date = s.sleep_date
)
SELECT subject_id, activity_date, sleep_type, readiness_score, hrv_balance, average_hrv, oura_avg_heart_rate,
  lowest_heart_rate, total_sleep_duration, deep_sleep_duration, rem_sleep_duration, light_sleep_duration,
  sleep_efficiency, bedtime_start, bedtime_end, apple_avg_heart_rate, max_heart_rate, min_heart_rate, hr_reading_count,
  last_value(weight_kg IGNORE NULLS) OVER w AS weight_kg,
  last_value(body_fat_pct IGNORE NULLS) OVER w AS body_fat_pct,
  last_value(lean_body_mass_kg IGNORE NULLS) OVER w AS lean_body_mass_kg,
  last_value(bmi IGNORE NULLS) OVER w AS bmi,
  workout_count, total_distance_meters, total_kilojoules, total_elapsed_time, total_elevation_gain, sport_types
FROM joined
WINDOW w AS (PARTITION BY subject_id ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
