-- Days outside the regime band versus the whole-series band per subject and signal.
-- uses: regime_labels
WITH l AS (
  SELECT subject_id, 'average_hrv' AS signal, CAST(average_hrv AS DOUBLE) AS value, regime_hrv_lower AS rlo, regime_hrv_upper AS rhi
  FROM regime_labels
  UNION ALL SELECT subject_id, 'lowest_heart_rate', CAST(lowest_heart_rate AS DOUBLE), regime_rhr_lower, regime_rhr_upper
  FROM regime_labels
), g AS (
  SELECT *, avg(value) OVER (PARTITION BY subject_id, signal) - stddev_samp(value) OVER (PARTITION BY subject_id, signal) AS glo,
            avg(value) OVER (PARTITION BY subject_id, signal) + stddev_samp(value) OVER (PARTITION BY subject_id, signal) AS ghi
  FROM l
), f AS (
  SELECT subject_id, signal, coalesce(value < rlo OR value > rhi, false) AS rf, coalesce(value < glo OR value > ghi, false) AS gf
  FROM g WHERE value IS NOT NULL
)
SELECT subject_id, signal, CAST(count(*) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE rf) AS BIGINT) AS regime_flags,
  CAST(count(*) FILTER (WHERE gf) AS BIGINT) AS global_flags, CAST(count(*) FILTER (WHERE rf AND gf) AS BIGINT) AS both_flags,
  CAST(count(*) FILTER (WHERE rf AND NOT gf) AS BIGINT) AS only_regime, CAST(count(*) FILTER (WHERE gf AND NOT rf) AS BIGINT) AS only_global
FROM f GROUP BY 1, 2
