-- The dashboard extract of the regime mart, ordered by subject and date.
-- uses: regime_labels
SELECT subject_id, activity_date, average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score, regime_hrv,
  regime_resting_hr, regime_hrv_mean, regime_hrv_sd, regime_hrv_upper, regime_hrv_lower, regime_rhr_mean, regime_rhr_sd,
  regime_rhr_upper, regime_rhr_lower, regime_sleep_mean, regime_readiness_mean
FROM regime_labels ORDER BY subject_id, activity_date
