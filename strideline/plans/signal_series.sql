-- The four daily signals in long form, nulls dropped.
-- uses: daily_health_summary
SELECT * FROM (
  SELECT subject_id, 'average_hrv' AS signal, activity_date, CAST(average_hrv AS DOUBLE) AS value FROM daily_health_summary
  UNION ALL SELECT subject_id, 'lowest_heart_rate', activity_date, CAST(lowest_heart_rate AS DOUBLE) FROM daily_health_summary
  UNION ALL SELECT subject_id, 'sleep_efficiency', activity_date, CAST(sleep_efficiency AS DOUBLE) FROM daily_health_summary
  UNION ALL SELECT subject_id, 'readiness_score', activity_date, CAST(readiness_score AS DOUBLE) FROM daily_health_summary
) WHERE value IS NOT NULL
