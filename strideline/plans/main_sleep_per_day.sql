-- The main sleep per subject and date: the longest long_sleep record.
-- uses: stage_sleep
SELECT subject_id, activity_date, id, total_sleep_duration FROM (
  SELECT subject_id, sleep_date AS activity_date, id, total_sleep_duration,
    row_number() OVER (PARTITION BY subject_id, sleep_date
                       ORDER BY total_sleep_duration DESC NULLS LAST, bedtime_start ASC NULLS LAST, id ASC) AS rn
  FROM stage_sleep WHERE sleep_type = 'long_sleep') WHERE rn = 1
