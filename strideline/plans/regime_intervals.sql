-- Regime spans from the first date through each change-point to the last date.
-- needs: change_points
-- uses: signal_series
WITH b AS (
  SELECT subject_id, signal, min(activity_date) AS d, 0 AS k FROM signal_series GROUP BY 1, 2
  UNION ALL SELECT subject_id, signal, cp_date, 1 FROM change_points
  UNION ALL SELECT subject_id, signal, max(activity_date), 2 FROM signal_series GROUP BY 1, 2
), o AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, signal ORDER BY k, d) AS i,
    lead(d) OVER (PARTITION BY subject_id, signal ORDER BY k, d) AS nd FROM b
)
SELECT subject_id, signal, CAST(i AS INTEGER) AS interval_number, d AS start_date, nd AS end_date FROM o WHERE nd IS NOT NULL
