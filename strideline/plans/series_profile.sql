-- Row count, date range and nulls per signal of each subject's daily series.
-- uses: daily_health_summary
SELECT subject_id, CAST(count(*) AS BIGINT) AS n_rows, min(activity_date) AS first_date, max(activity_date) AS last_date,
  CAST(count(*) FILTER (WHERE average_hrv IS NULL) AS BIGINT) AS null_average_hrv,
  CAST(count(*) FILTER (WHERE lowest_heart_rate IS NULL) AS BIGINT) AS null_lowest_heart_rate,
  CAST(count(*) FILTER (WHERE sleep_efficiency IS NULL) AS BIGINT) AS null_sleep_efficiency,
  CAST(count(*) FILTER (WHERE readiness_score IS NULL) AS BIGINT) AS null_readiness_score
FROM daily_health_summary GROUP BY 1
