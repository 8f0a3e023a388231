-- Current report per (employee, start text), then date, rule, parent and key checks.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, start_date ORDER BY recorded_at DESC, coalesce((CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END), DATE '9999-12-31') DESC,
      substitute_id DESC NULLS LAST, end_date DESC NULLS FIRST) AS rn FROM absences) WHERE rn = 1),
d AS (SELECT *, CASE WHEN (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL OR (end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL) THEN 'date'
                     WHEN (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) THEN 'rule'
                     WHEN employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
                       OR (substitute_id IS NOT NULL AND substitute_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)) THEN 'parent' END AS r0 FROM cur),
w AS (SELECT *, row_number() OVER (PARTITION BY employee_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) ORDER BY recorded_at DESC, coalesce((CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END), DATE '9999-12-31') DESC,
        substitute_id DESC NULLS LAST, start_date DESC) AS wn FROM d WHERE r0 IS NULL)
SELECT d.employee_id, d.start_date AS start_text,
  CASE WHEN coalesce(d.r0, CASE WHEN w.wn > 1 THEN 'key' END) IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
  coalesce(d.r0, CASE WHEN w.wn > 1 THEN 'key' END) AS reason
FROM d LEFT JOIN w ON w.employee_id = d.employee_id AND w.start_date = d.start_date
