-- Life events of the week up to each detected change-point.
-- needs: change_points
WITH m AS (
  SELECT c.subject_id, c.signal, c.cp_date, regexp_replace(e.label, '^\s+|\s+$', '', 'g') AS label, e.event_date
  FROM change_points c JOIN life_events e ON e.subject_id = c.subject_id
   AND e.event_date BETWEEN c.cp_date - INTERVAL 7 DAY AND c.cp_date
), l AS (
  SELECT subject_id, signal, cp_date, label, min(event_date) AS first_date, count(*) AS n FROM m GROUP BY 1, 2, 3, 4
), a AS (
  SELECT subject_id, signal, cp_date, string_agg(label, '; ' ORDER BY first_date, label) AS labels, sum(n) AS n
  FROM l GROUP BY 1, 2, 3
)
SELECT c.subject_id, c.signal, c.cp_date, a.labels, CAST(coalesce(a.n, 0) AS BIGINT) AS n_events
FROM change_points c LEFT JOIN a ON a.subject_id = c.subject_id AND a.signal = c.signal AND a.cp_date = c.cp_date
