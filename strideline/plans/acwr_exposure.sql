-- How often the acute-to-chronic distance ratio is defined and above 1.5, per subject.
-- needs: training_load_features
SELECT subject_id, CAST(count(*) AS BIGINT) AS n_days, CAST(count(acwr_distance) AS BIGINT) AS ratio_days,
  CAST(count(*) FILTER (WHERE acwr_distance > 1.5) AS BIGINT) AS high_days, max(acwr_distance) AS max_acwr_distance,
  CASE WHEN count(acwr_distance) > 0 THEN count(*) FILTER (WHERE acwr_distance > 1.5) / count(acwr_distance) END AS high_share,
  min(activity_date) FILTER (WHERE acwr_distance > 1.5) AS first_high_date
FROM training_load_features GROUP BY 1
