-- Days from each detected change-point to the first rolling-baseline flag after it.
-- needs: change_points
-- uses: rolling_baseline
SELECT c.subject_id, c.signal, c.cp_date AS pelt_cp_date,
  min(r.activity_date) AS rolling_flag_date,
  CAST(date_diff('day', c.cp_date, min(r.activity_date)) AS INTEGER) AS latency_days
FROM change_points c
LEFT JOIN rolling_baseline r ON r.subject_id = c.subject_id AND r.signal = c.signal AND r.activity_date > c.cp_date
  AND r.rolling_mean_30 IS NOT NULL AND abs(r.rolling_mean_30 - r.series_mean) > r.series_sd
GROUP BY 1, 2, 3
