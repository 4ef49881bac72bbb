-- Typed activities: latest load per (subject_id, id), UTC date and JSON fields.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC, raw_json DESC) AS rn
    FROM raw_activities) WHERE rn = 1
)
SELECT subject_id, id, name, sport_type, start_date, CAST(start_date AS DATE) AS activity_date, elapsed_time,
  CAST(round(TRY_CAST(json_extract_string(raw_json, '$.moving_time') AS DOUBLE)) AS BIGINT) AS moving_time,
  distance AS distance_meters,
  TRY_CAST(json_extract_string(raw_json, '$.total_elevation_gain') AS DOUBLE) AS elevation_gain,
  TRY_CAST(json_extract_string(raw_json, '$.average_speed') AS DOUBLE) AS average_speed,
  TRY_CAST(json_extract_string(raw_json, '$.average_watts') AS DOUBLE) AS average_watts,
  TRY_CAST(json_extract_string(raw_json, '$.weighted_average_watts') AS DOUBLE) AS weighted_avg_watts,
  TRY_CAST(json_extract_string(raw_json, '$.kilojoules') AS DOUBLE) AS kilojoules,
  TRY_CAST(json_extract_string(raw_json, '$.elev_high') AS DOUBLE) AS elev_high,
  TRY_CAST(json_extract_string(raw_json, '$.elev_low') AS DOUBLE) AS elev_low,
  TRY_CAST(json_extract_string(raw_json, '$.has_heartrate') AS BOOLEAN) AS has_heartrate,
  json_extract_string(raw_json, '$.device_name') AS device_name,
  try_strptime(substr(json_extract_string(raw_json, '$.start_date_local'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS start_date_local,
  loaded_at
FROM latest
