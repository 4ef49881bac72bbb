-- Where pre-transition load sits within each subject's comparison distribution, across the cohort.
-- uses: describe_comparison
WITH l AS (
  SELECT feature, 'pre_hrv_transition' AS transition, pre_hrv_percentile AS pct FROM describe_comparison
  UNION ALL SELECT feature, 'pre_rhr_transition', pre_rhr_percentile FROM describe_comparison
)
SELECT feature, transition, CAST(count(pct) AS BIGINT) AS n_subjects, avg(pct) AS mean_percentile,
  CAST(count(*) FILTER (WHERE pct >= 90) AS BIGINT) AS n_top_decile
FROM l GROUP BY 1, 2
