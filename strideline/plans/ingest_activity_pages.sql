-- raw_activities after the incremental load of landed activity lists.
WITH p AS (
  SELECT * FROM landed_pages WHERE feed = 'activities' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), o AS (
  SELECT subject_id, file_name, i, CAST(json_extract(CAST(body AS JSON), '$[' || i || ']') AS VARCHAR) AS raw_json
  FROM (SELECT *, unnest(range(CAST(json_array_length(CAST(body AS JSON)) AS BIGINT))) AS i FROM p)
), f AS (
  SELECT subject_id, file_name, i, raw_json,
    json_extract_string(raw_json, '$.id') AS id, json_extract_string(raw_json, '$.name') AS name,
    json_extract_string(raw_json, '$.sport_type') AS sport_type,
    try_strptime(substr(json_extract_string(raw_json, '$.start_date'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS start_date,
    CAST(round(TRY_CAST(json_extract_string(raw_json, '$.elapsed_time') AS DOUBLE)) AS BIGINT) AS elapsed_time,
    TRY_CAST(json_extract_string(raw_json, '$.distance') AS DOUBLE) AS distance
  FROM o WHERE json_type(CAST(raw_json AS JSON)) = 'OBJECT'
), c AS (SELECT subject_id, max(start_date) AS cutoff FROM raw_activities GROUP BY 1),
b AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.subject_id, f.id ORDER BY f.file_name DESC, f.i DESC) AS rn
    FROM f LEFT JOIN c ON c.subject_id = f.subject_id
    WHERE f.id IS NOT NULL AND (c.cutoff IS NULL OR f.start_date > c.cutoff)) WHERE rn = 1
)
SELECT s.subject_id, s.id, s.name, s.sport_type, s.start_date, s.elapsed_time, s.distance, s.raw_json, s.loaded_at
FROM raw_activities s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.subject_id = s.subject_id AND b.id = s.id)
UNION ALL
SELECT subject_id, id, name, sport_type, start_date, elapsed_time, distance, raw_json,
  (SELECT max(fetched_at) FROM landed_pages WHERE feed = 'activities') AS loaded_at
FROM b
