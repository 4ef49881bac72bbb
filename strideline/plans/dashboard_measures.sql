-- Monthly dashboard measures per subject.
-- uses: regime_labels
SELECT subject_id, CAST(date_trunc('month', activity_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
  CAST(sum(average_hrv) AS BIGINT) AS hrv_sum, CAST(sum(lowest_heart_rate) AS BIGINT) AS rhr_sum,
  CAST(sum(sleep_efficiency) AS BIGINT) AS sleep_efficiency_sum, CAST(sum(readiness_score) AS BIGINT) AS readiness_sum,
  avg(regime_hrv_mean) AS hrv_mean_avg, avg(regime_hrv_upper) AS hrv_upper_avg, avg(regime_hrv_lower) AS hrv_lower_avg,
  avg(regime_rhr_mean) AS rhr_mean_avg, avg(regime_rhr_upper) AS rhr_upper_avg, avg(regime_rhr_lower) AS rhr_lower_avg
FROM regime_labels GROUP BY 1, 2
