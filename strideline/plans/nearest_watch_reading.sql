-- The closest watch reading for each backfill sample.
-- uses: hr_band_matches
SELECT subject_id, activity_id, sample_index, heart_rate AS heartrate_aw, gap_sec FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, activity_id, sample_index
                               ORDER BY gap_sec, reading_ts_utc, heart_rate) AS rn
  FROM hr_band_matches) WHERE rn = 1
