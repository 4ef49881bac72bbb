-- Daily heart-rate statistics per subject across all devices.
SELECT subject_id, CAST(start_date AS DATE) AS activity_date, avg(heart_rate) AS avg_heart_rate,
  max(heart_rate) AS max_heart_rate, min(heart_rate) AS min_heart_rate, CAST(count(*) AS BIGINT) AS hr_reading_count
FROM raw_heart_rate GROUP BY 1, 2
