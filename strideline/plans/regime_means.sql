-- Whole-series means before and after each detected change-point.
-- needs: change_points
-- uses: signal_series
WITH m AS (
  SELECT c.subject_id, c.signal, c.cp_date,
    avg(s.value) FILTER (WHERE s.activity_date <= c.cp_date) AS before_mean,
    avg(s.value) FILTER (WHERE s.activity_date > c.cp_date) AS after_mean
  FROM change_points c JOIN signal_series s ON s.subject_id = c.subject_id AND s.signal = c.signal
  GROUP BY 1, 2, 3
)
SELECT subject_id, signal, cp_date, before_mean, after_mean, abs(after_mean - before_mean) AS delta,
  CASE WHEN before_mean <> 0 THEN abs(after_mean - before_mean) / before_mean * 100 END AS pct_change,
  CASE WHEN after_mean < before_mean THEN '↓ DOWN' ELSE '↑ UP' END AS direction
FROM m
