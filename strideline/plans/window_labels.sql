-- Incomplete, comparison and pre-transition labels of the load rows.
-- needs: training_load_features
WITH f AS (
  SELECT *, min(activity_date) OVER (PARTITION BY subject_id) AS first_date FROM training_load_features
), m AS (
  SELECT subject_id, cp_date, bool_or(signal = 'average_hrv') AS is_hrv, bool_or(signal = 'lowest_heart_rate') AS is_rhr
  FROM marked_changes WHERE signal IN ('average_hrv', 'lowest_heart_rate') GROUP BY 1, 2
)
SELECT f.subject_id, f.activity_date,
  CASE WHEN m.is_rhr THEN 'pre_rhr_transition' WHEN m.is_hrv THEN 'pre_hrv_transition'
       WHEN f.activity_date < f.first_date + INTERVAL 13 DAY THEN 'incomplete' ELSE 'comparison' END AS window_label,
  distance_14d, elapsed_14d, kj_14d, workout_days_14d, acwr_distance, acwr_elapsed
FROM f LEFT JOIN m ON m.subject_id = f.subject_id AND m.cp_date = f.activity_date
