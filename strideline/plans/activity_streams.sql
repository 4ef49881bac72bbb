-- Typed telemetry: one row per activity and sample position of the latest load of each channel.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, activity_id, stream_type
                                 ORDER BY loaded_at DESC, stream_json DESC) AS rn
    FROM raw_streams
    WHERE stream_type IN ('time', 'heartrate', 'cadence', 'velocity_smooth', 'altitude', 'grade_smooth', 'distance', 'moving', 'latlng')
  ) WHERE rn = 1
), ch AS (
  SELECT subject_id, activity_id,
    max(CASE WHEN stream_type = 'time' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS t,
    max(CASE WHEN stream_type = 'heartrate' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS hr,
    max(CASE WHEN stream_type = 'cadence' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS cad,
    max(CASE WHEN stream_type = 'velocity_smooth' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS vel,
    max(CASE WHEN stream_type = 'altitude' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS alt,
    max(CASE WHEN stream_type = 'grade_smooth' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS grade,
    max(CASE WHEN stream_type = 'distance' THEN CAST(stream_json AS JSON)::DOUBLE[] END) AS dist,
    max(CASE WHEN stream_type = 'moving' THEN CAST(stream_json AS JSON)::BOOLEAN[] END) AS mov,
    max(CASE WHEN stream_type = 'latlng' THEN CAST(stream_json AS JSON)::DOUBLE[][] END) AS ll
  FROM latest GROUP BY 1, 2
), n AS (
  SELECT *, greatest(coalesce(len(t), 0), coalesce(len(hr), 0), coalesce(len(cad), 0), coalesce(len(vel), 0),
    coalesce(len(alt), 0), coalesce(len(grade), 0), coalesce(len(dist), 0), coalesce(len(mov), 0), coalesce(len(ll), 0)) AS n
  FROM ch
), s AS (SELECT *, unnest(range(n)) AS i FROM n)
SELECT subject_id, activity_id, CAST(i AS BIGINT) AS sample_index,
  CAST(round(t[i + 1]) AS BIGINT) AS time_offset_sec, CAST(round(hr[i + 1]) AS BIGINT) AS heartrate,
  CAST(round(cad[i + 1]) AS BIGINT) AS cadence_spm, vel[i + 1] AS velocity_mps, alt[i + 1] AS altitude_m,
  grade[i + 1] AS grade_pct, dist[i + 1] AS distance_m, mov[i + 1] AS is_moving,
  ll[i + 1][1] AS latitude, ll[i + 1][2] AS longitude
FROM s
