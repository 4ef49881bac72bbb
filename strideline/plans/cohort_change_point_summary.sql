-- Per signal: series, series with change, change-points, downward ones and shift sizes.
-- needs: change_points
-- uses: signal_series, regime_means
WITH s AS (SELECT DISTINCT subject_id, signal FROM signal_series),
c AS (SELECT subject_id, signal, count(*) AS n FROM change_points GROUP BY 1, 2),
a AS (
  SELECT s.signal, count(*) AS n_series, count(*) FILTER (WHERE c.n > 0) AS n_with_change, coalesce(sum(c.n), 0) AS n_cp
  FROM s LEFT JOIN c ON c.subject_id = s.subject_id AND c.signal = s.signal GROUP BY 1
), m AS (
  SELECT signal, count(*) FILTER (WHERE direction = '↓ DOWN') AS n_down, avg(delta) AS mean_delta,
    median(pct_change) AS median_pct_change FROM regime_means GROUP BY 1
)
SELECT a.signal, CAST(a.n_series AS BIGINT) AS n_series, CAST(a.n_with_change AS BIGINT) AS n_with_change,
  CAST(a.n_cp AS BIGINT) AS n_change_points, CAST(coalesce(m.n_down, 0) AS BIGINT) AS n_down, m.mean_delta, m.median_pct_change
FROM a LEFT JOIN m ON m.signal = a.signal
