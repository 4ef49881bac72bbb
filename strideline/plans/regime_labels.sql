-- The regime mart: daily rows labelled by marked change-points, with regime and whole-series baselines.
-- uses: daily_health_summary
WITH cps AS (
  SELECT DISTINCT subject_id, signal, cp_date FROM marked_changes WHERE signal IN ('average_hrv', 'lowest_heart_rate')
), lab AS (
  SELECT d.*,
    'Regime ' || CAST(1 + (SELECT count(*) FROM cps c WHERE c.subject_id = d.subject_id AND c.signal = 'average_hrv'
                                AND c.cp_date < d.activity_date) AS VARCHAR) AS regime_hrv,
    'Regime ' || CAST(1 + (SELECT count(*) FROM cps c WHERE c.subject_id = d.subject_id AND c.signal = 'lowest_heart_rate'
                                AND c.cp_date < d.activity_date) AS VARCHAR) AS regime_resting_hr
  FROM daily_health_summary d
), st AS (
  SELECT *,
    avg(CAST(average_hrv AS DOUBLE)) OVER h AS hm, stddev_samp(CAST(average_hrv AS DOUBLE)) OVER h AS hs,
    CAST(min(average_hrv) OVER h AS DOUBLE) AS hmin, CAST(max(average_hrv) OVER h AS DOUBLE) AS hmax,
    avg(CAST(lowest_heart_rate AS DOUBLE)) OVER r AS rm, stddev_samp(CAST(lowest_heart_rate AS DOUBLE)) OVER r AS rs,
    CAST(min(lowest_heart_rate) OVER r AS DOUBLE) AS rmin, CAST(max(lowest_heart_rate) OVER r AS DOUBLE) AS rmax,
    avg(CAST(sleep_efficiency AS DOUBLE)) OVER g AS sm, stddev_samp(CAST(sleep_efficiency AS DOUBLE)) OVER g AS ss,
    CAST(min(sleep_efficiency) OVER g AS DOUBLE) AS smin, CAST(max(sleep_efficiency) OVER g AS DOUBLE) AS smax,
    avg(CAST(readiness_score AS DOUBLE)) OVER g AS dm, stddev_samp(CAST(readiness_score AS DOUBLE)) OVER g AS ds,
    CAST(min(readiness_score) OVER g AS DOUBLE) AS dmin, CAST(max(readiness_score) OVER g AS DOUBLE) AS dmax
  FROM lab
  WINDOW h AS (PARTITION BY subject_id, regime_hrv), r AS (PARTITION BY subject_id, regime_resting_hr),
         g AS (PARTITION BY subject_id)
)
SELECT subject_id, activity_date, average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score, hrv_balance,
  total_sleep_duration, deep_sleep_duration, rem_sleep_duration, light_sleep_duration, bedtime_start, bedtime_end,
  workout_count, total_distance_meters, total_kilojoules, total_elapsed_time, sport_types, regime_hrv, regime_resting_hr,
  hm AS regime_hrv_mean, hs AS regime_hrv_sd, hm + hs AS regime_hrv_upper, hm - hs AS regime_hrv_lower,
  hmin AS regime_hrv_min, hmax AS regime_hrv_max,
  rm AS regime_rhr_mean, rs AS regime_rhr_sd, rm + rs AS regime_rhr_upper, rm - rs AS regime_rhr_lower,
  rmin AS regime_rhr_min, rmax AS regime_rhr_max,
  sm AS regime_sleep_mean, ss AS regime_sleep_sd, sm + ss AS regime_sleep_upper, sm - ss AS regime_sleep_lower,
  smin AS regime_sleep_min, smax AS regime_sleep_max,
  dm AS regime_readiness_mean, ds AS regime_readiness_sd, dm + ds AS regime_readiness_upper,
  dm - ds AS regime_readiness_lower, dmin AS regime_readiness_min, dmax AS regime_readiness_max
FROM st
