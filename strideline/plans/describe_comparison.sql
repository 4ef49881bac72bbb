-- Comparison distribution per subject and feature beside pre-transition values and percentile ranks.
-- uses: window_labels
WITH l AS (
  SELECT subject_id, activity_date, window_label, 'distance_14d' AS feature, CAST(distance_14d AS DOUBLE) AS value FROM window_labels
  UNION ALL SELECT subject_id, activity_date, window_label, 'elapsed_14d', CAST(elapsed_14d AS DOUBLE) FROM window_labels
  UNION ALL SELECT subject_id, activity_date, window_label, 'kj_14d', CAST(kj_14d AS DOUBLE) FROM window_labels
  UNION ALL SELECT subject_id, activity_date, window_label, 'workout_days_14d', CAST(workout_days_14d AS DOUBLE) FROM window_labels
  UNION ALL SELECT subject_id, activity_date, window_label, 'acwr_distance', CAST(acwr_distance AS DOUBLE) FROM window_labels
  UNION ALL SELECT subject_id, activity_date, window_label, 'acwr_elapsed', CAST(acwr_elapsed AS DOUBLE) FROM window_labels
), s AS (
  SELECT subject_id, feature,
    count(value) FILTER (WHERE window_label = 'comparison') AS n,
    avg(value) FILTER (WHERE window_label = 'comparison') AS mean,
    median(value) FILTER (WHERE window_label = 'comparison') AS med,
    stddev_samp(value) FILTER (WHERE window_label = 'comparison') AS sd,
    min(value) FILTER (WHERE window_label = 'comparison') AS mn,
    max(value) FILTER (WHERE window_label = 'comparison') AS mx,
    arg_min(value, activity_date) FILTER (WHERE window_label = 'pre_hrv_transition') AS hv,
    arg_min(value, activity_date) FILTER (WHERE window_label = 'pre_rhr_transition') AS rv
  FROM l GROUP BY 1, 2
)
SELECT subject_id, feature, CAST(n AS BIGINT) AS comparison_n, mean AS comparison_mean, med AS comparison_median,
  sd AS comparison_std, mn AS comparison_min, mx AS comparison_max,
  hv AS pre_hrv_value,
  CASE WHEN hv IS NOT NULL AND n > 0 THEN 100.0 * (SELECT count(*) FROM l WHERE l.subject_id = s.subject_id AND l.feature = s.feature
       AND l.window_label = 'comparison' AND l.value <= hv) / n END AS pre_hrv_percentile,
  rv AS pre_rhr_value,
  CASE WHEN rv IS NOT NULL AND n > 0 THEN 100.0 * (SELECT count(*) FROM l WHERE l.subject_id = s.subject_id AND l.feature = s.feature
       AND l.window_label = 'comparison' AND l.value <= rv) / n END AS pre_rhr_percentile
FROM s
