-- Rows per subject and window label, with pre-transition labels checked to occur once.
-- uses: window_labels
WITH c AS (SELECT subject_id, window_label, count(*) AS n FROM window_labels GROUP BY 1, 2),
e AS (SELECT DISTINCT subject_id, unnest(['pre_hrv_transition', 'pre_rhr_transition']) AS window_label FROM window_labels),
a AS (
  SELECT coalesce(c.subject_id, e.subject_id) AS subject_id, coalesce(c.window_label, e.window_label) AS window_label,
    CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
  FROM c FULL JOIN e ON c.subject_id = e.subject_id AND c.window_label = e.window_label
)
SELECT subject_id, window_label, n_rows,
  (window_label IN ('pre_hrv_transition', 'pre_rhr_transition') AND n_rows <> 1) AS violation
FROM a
