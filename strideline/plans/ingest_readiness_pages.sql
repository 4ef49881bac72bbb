-- raw_readiness after merging landed readiness pages: batch keys replaced by their last occurrence.
WITH p AS (
  SELECT * FROM landed_pages
  WHERE feed = 'readiness' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
), r AS (
  SELECT subject_id, file_name, i, CAST(json_extract(CAST(body AS JSON), '$.data[' || i || ']') AS VARCHAR) AS raw_json
  FROM (SELECT *, unnest(range(CAST(json_array_length(CAST(body AS JSON), '$.data') AS BIGINT))) AS i FROM p)
), k AS (
  SELECT *, json_extract_string(raw_json, '$.id') AS id, TRY_CAST(json_extract_string(raw_json, '$.day') AS DATE) AS day FROM r
), b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, id ORDER BY file_name DESC, i DESC) AS rn
    FROM k WHERE id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
)
SELECT s.subject_id, s.id, s.day, s.raw_json, s.loaded_at FROM raw_readiness s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.subject_id = s.subject_id AND b.id = s.id)
UNION ALL
SELECT subject_id, id, day, raw_json,
  (SELECT max(fetched_at) FROM landed_pages WHERE feed = 'readiness') AS loaded_at
FROM b
