-- Typed readiness records: latest load per (subject_id, id), JSON fields extracted.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC, raw_json DESC) AS rn
    FROM raw_readiness) WHERE rn = 1
)
SELECT subject_id, id, day AS readiness_date,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.score') AS DOUBLE)) AS BIGINT) AS readiness_score,
  TRY_CAST(json_extract_string(raw_json, '$.temperature_deviation') AS DOUBLE) AS temperature_deviation,
  TRY_CAST(json_extract_string(raw_json, '$.temperature_trend_deviation') AS DOUBLE) AS temperature_trend_deviation,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.activity_balance') AS DOUBLE)) AS BIGINT) AS contrib_activity_balance,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.body_temperature') AS DOUBLE)) AS BIGINT) AS contrib_body_temperature,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.hrv_balance') AS DOUBLE)) AS BIGINT) AS contrib_hrv_balance,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.previous_day_activity') AS DOUBLE)) AS BIGINT) AS contrib_previous_day_activity,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.previous_night') AS DOUBLE)) AS BIGINT) AS contrib_previous_night,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.recovery_index') AS DOUBLE)) AS BIGINT) AS contrib_recovery_index,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.resting_heart_rate') AS DOUBLE)) AS BIGINT) AS contrib_resting_heart_rate,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.contributors.sleep_balance') AS DOUBLE)) AS BIGINT) AS contrib_sleep_balance,
  try_strptime(substr(json_extract_string(raw_json, '$.timestamp'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS readiness_timestamp,
  loaded_at
FROM latest
