-- Nearest detected change-point of the same series for each marked date.
-- needs: change_points
WITH m AS (SELECT DISTINCT subject_id, signal, cp_date AS marked_date FROM marked_changes),
r AS (
  SELECT m.subject_id, m.signal, m.marked_date, c.cp_date,
    row_number() OVER (PARTITION BY m.subject_id, m.signal, m.marked_date
                       ORDER BY abs(date_diff('day', m.marked_date, c.cp_date)), c.cp_date) AS rn
  FROM m LEFT JOIN change_points c ON c.subject_id = m.subject_id AND c.signal = m.signal
)
SELECT subject_id, signal, marked_date, cp_date AS detected_date,
  CAST(date_diff('day', marked_date, cp_date) AS INTEGER) AS days_off
FROM r WHERE rn = 1
