-- The naive 30-observation rolling baseline of every signal series.
-- uses: signal_series
SELECT subject_id, signal, activity_date, value,
  CAST(count(value) OVER w AS INTEGER) AS n_in_window,
  CASE WHEN count(value) OVER w >= 10 THEN avg(value) OVER w END AS rolling_mean_30,
  avg(value) OVER (PARTITION BY subject_id, signal) AS series_mean,
  stddev_samp(value) OVER (PARTITION BY subject_id, signal) AS series_sd
FROM signal_series
WINDOW w AS (PARTITION BY subject_id, signal ORDER BY activity_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
