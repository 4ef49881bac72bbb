-- Body-composition readings renamed; body-fat fractions in percent.
SELECT subject_id, id, source, start_date AS start_time, end_date AS end_time,
  CASE WHEN type = 'HKQuantityTypeIdentifierBodyFatPercentage' THEN value * 100 ELSE value END AS value,
  type AS measurement_type, unit, raw_json, creation AS created_at
FROM raw_body_composition
