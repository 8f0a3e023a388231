-- Mean closed-absence length per employee, plus the overall mean.
WITH cur_abs AS (
  SELECT employee_id, substitute_id, s AS start_date, e AS end_date, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
    FROM (SELECT employee_id, substitute_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
closed AS (SELECT employee_id, (end_date - start_date) AS len FROM cur_abs WHERE end_date IS NOT NULL AND end_date >= start_date),
ids AS (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL UNION SELECT employee_id FROM closed)
SELECT ids.employee_id, coalesce(avg(c.len), 0.0)::DOUBLE AS avg_days FROM ids LEFT JOIN closed c ON c.employee_id = ids.employee_id GROUP BY ids.employee_id
UNION ALL SELECT 'All', avg(len)::DOUBLE FROM closed
