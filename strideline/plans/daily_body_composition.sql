-- Last non-null value of each body measure per subject and day.
-- uses: stage_body_composition
SELECT subject_id, CAST(start_time AS DATE) AS activity_date,
  arg_max(value, (start_time, value)) FILTER (WHERE measurement_type = 'HKQuantityTypeIdentifierBodyMass' AND value IS NOT NULL) AS weight_kg,
  arg_max(value, (start_time, value)) FILTER (WHERE measurement_type = 'HKQuantityTypeIdentifierBodyFatPercentage' AND value IS NOT NULL) AS body_fat_pct,
  arg_max(value, (start_time, value)) FILTER (WHERE measurement_type = 'HKQuantityTypeIdentifierLeanBodyMass' AND value IS NOT NULL) AS lean_body_mass_kg,
  arg_max(value, (start_time, value)) FILTER (WHERE measurement_type = 'HKQuantityTypeIdentifierBodyMassIndex' AND value IS NOT NULL) AS bmi
FROM stage_body_composition GROUP BY 1, 2
