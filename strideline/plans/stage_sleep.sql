-- Typed sleep records: latest load per (subject_id, id), JSON fields extracted.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC, raw_json DESC) AS rn
    FROM raw_sleep) WHERE rn = 1
), j AS (
  SELECT subject_id, id, day, loaded_at,
    json_extract_string(raw_json, '$.type') AS sleep_type,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.score') AS DOUBLE) AS readiness_score,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.contributors.activity_balance') AS DOUBLE) AS activity_balance,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.contributors.hrv_balance') AS DOUBLE) AS hrv_balance,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.contributors.resting_heart_rate') AS DOUBLE) AS resting_heart_rate_score,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.contributors.sleep_balance') AS DOUBLE) AS sleep_balance,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.contributors.body_temperature') AS DOUBLE) AS body_temperature_score,
    TRY_CAST(json_extract_string(raw_json, '$.readiness.temperature_deviation') AS DOUBLE) AS temperature_deviation,
    TRY_CAST(json_extract_string(raw_json, '$.efficiency') AS DOUBLE) AS efficiency,
    TRY_CAST(json_extract_string(raw_json, '$.average_hrv') AS DOUBLE) AS average_hrv,
    TRY_CAST(json_extract_string(raw_json, '$.average_heart_rate') AS DOUBLE) AS average_heart_rate,
    TRY_CAST(json_extract_string(raw_json, '$.lowest_heart_rate') AS DOUBLE) AS lowest_heart_rate,
    TRY_CAST(json_extract_string(raw_json, '$.average_breath') AS DOUBLE) AS average_breath,
    TRY_CAST(json_extract_string(raw_json, '$.total_sleep_duration') AS DOUBLE) AS total_sleep_duration,
    TRY_CAST(json_extract_string(raw_json, '$.deep_sleep_duration') AS DOUBLE) AS deep_sleep_duration,
    TRY_CAST(json_extract_string(raw_json, '$.rem_sleep_duration') AS DOUBLE) AS rem_sleep_duration,
    TRY_CAST(json_extract_string(raw_json, '$.light_sleep_duration') AS DOUBLE) AS light_sleep_duration,
    TRY_CAST(json_extract_string(raw_json, '$.awake_time') AS DOUBLE) AS awake_time,
    TRY_CAST(json_extract_string(raw_json, '$.latency') AS DOUBLE) AS sleep_latency,
    try_strptime(substr(json_extract_string(raw_json, '$.bedtime_start'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS bedtime_start,
    try_strptime(substr(json_extract_string(raw_json, '$.bedtime_end'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS bedtime_end,
    json_extract_string(raw_json, '$.sleep_phase_5_min') AS sleep_phases
  FROM latest
)
SELECT subject_id, id, day AS sleep_date, sleep_type,
  CAST(round(readiness_score) AS BIGINT) AS readiness_score,
  CAST(round(activity_balance) AS BIGINT) AS activity_balance,
  CAST(round(hrv_balance) AS BIGINT) AS hrv_balance,
  CAST(round(resting_heart_rate_score) AS BIGINT) AS resting_heart_rate_score,
  CAST(round(sleep_balance) AS BIGINT) AS sleep_balance,
  CAST(round(body_temperature_score) AS BIGINT) AS body_temperature_score,
  temperature_deviation,
  CAST(round(efficiency) AS BIGINT) AS efficiency,
  CAST(round(average_hrv) AS BIGINT) AS average_hrv,
  average_heart_rate,
  CAST(round(lowest_heart_rate) AS BIGINT) AS lowest_heart_rate,
  average_breath,
  CAST(round(total_sleep_duration) AS BIGINT) AS total_sleep_duration,
  CAST(round(deep_sleep_duration) AS BIGINT) AS deep_sleep_duration,
  CAST(round(rem_sleep_duration) AS BIGINT) AS rem_sleep_duration,
  CAST(round(light_sleep_duration) AS BIGINT) AS light_sleep_duration,
  CAST(round(awake_time) AS BIGINT) AS awake_time,
  CAST(round(sleep_latency) AS BIGINT) AS sleep_latency,
  bedtime_start, bedtime_end, sleep_phases, loaded_at
FROM j
