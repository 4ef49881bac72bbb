-- Twenty equal-width bins of each feature's comparison values per subject.
-- uses: window_labels
WITH l AS (
  SELECT subject_id, 'distance_14d' AS feature, CAST(distance_14d AS DOUBLE) AS value, window_label FROM window_labels
  UNION ALL SELECT subject_id, 'elapsed_14d', CAST(elapsed_14d AS DOUBLE), window_label FROM window_labels
  UNION ALL SELECT subject_id, 'kj_14d', CAST(kj_14d AS DOUBLE), window_label FROM window_labels
  UNION ALL SELECT subject_id, 'workout_days_14d', CAST(workout_days_14d AS DOUBLE), window_label FROM window_labels
  UNION ALL SELECT subject_id, 'acwr_distance', CAST(acwr_distance AS DOUBLE), window_label FROM window_labels
  UNION ALL SELECT subject_id, 'acwr_elapsed', CAST(acwr_elapsed AS DOUBLE), window_label FROM window_labels
), v AS (SELECT subject_id, feature, value FROM l WHERE window_label = 'comparison' AND value IS NOT NULL),
r AS (
  SELECT subject_id, feature,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY 1, 2
), g AS (
  SELECT subject_id, feature, lo, (hi - lo) / 20.0 AS w, b AS bin FROM r, range(1, 21) t(b)
)
SELECT g.subject_id, g.feature, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
  CAST((SELECT count(*) FROM v WHERE v.subject_id = g.subject_id AND v.feature = g.feature
        AND v.value >= g.lo + (g.bin - 1) * g.w AND (v.value < g.lo + g.bin * g.w OR g.bin = 20)) AS BIGINT) AS n
FROM g
