-- Descriptive statistics per subject, signal and regime.
-- uses: regime_labels
WITH l AS (
  SELECT subject_id, activity_date, 'average_hrv' AS signal, regime_hrv AS regime, CAST(average_hrv AS DOUBLE) AS value FROM regime_labels
  UNION ALL SELECT subject_id, activity_date, 'lowest_heart_rate', regime_resting_hr, CAST(lowest_heart_rate AS DOUBLE) FROM regime_labels
  UNION ALL SELECT subject_id, activity_date, 'sleep_efficiency', 'Regime 1', CAST(sleep_efficiency AS DOUBLE) FROM regime_labels
  UNION ALL SELECT subject_id, activity_date, 'readiness_score', 'Regime 1', CAST(readiness_score AS DOUBLE) FROM regime_labels
)
SELECT subject_id, signal, regime, CAST(count(*) AS BIGINT) AS n_days, CAST(count(value) AS BIGINT) AS n_values,
  avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, max(value) AS max,
  min(activity_date) AS first_date, max(activity_date) AS last_date
FROM l GROUP BY 1, 2, 3
