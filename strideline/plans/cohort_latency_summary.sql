-- Per signal: how often and how late the rolling baseline flags detected changes.
-- needs: change_points
-- uses: detection_latency
SELECT signal, CAST(count(*) AS BIGINT) AS n_change_points, CAST(count(latency_days) AS BIGINT) AS n_flagged,
  avg(latency_days) AS mean_latency_days, median(latency_days) AS median_latency_days,
  max(latency_days) AS max_latency_days
FROM detection_latency GROUP BY 1
