-- Current absences of the reports from 2024 on, against those known before.
WITH reports AS (
  SELECT employee_id, substitute_id, recorded_at, recorded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_new, end_date AS e_text,
    (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s,
    (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e
  FROM absences),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_new, employee_id, s ORDER BY recorded_at DESC,
      coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
  FROM reports WHERE s IS NOT NULL AND (e_text IS NULL OR e IS NOT NULL)),
judged AS (
  SELECT *, CASE WHEN e < s THEN 'rule'
    WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'parent'
    WHEN substitute_id NOT IN (SELECT employee_id FROM employees) THEN 'parent' END AS reason
  FROM ranked WHERE rn = 1),
stored AS (SELECT employee_id, s, e, substitute_id, true AS held FROM judged WHERE NOT is_new AND reason IS NULL)
SELECT n.employee_id, n.s AS start_date,
  CASE WHEN n.reason IS NOT NULL THEN 'rejected' WHEN o.held IS NULL THEN 'inserted'
    WHEN n.substitute_id IS NOT DISTINCT FROM o.substitute_id AND n.e IS NOT DISTINCT FROM o.e THEN 'unchanged'
    ELSE 'updated' END AS status,
  n.reason, o.substitute_id AS old_substitute_id,
  CASE WHEN n.reason IS NULL THEN n.substitute_id ELSE o.substitute_id END AS new_substitute_id,
  o.e AS old_end_date, CASE WHEN n.reason IS NULL THEN n.e ELSE o.e END AS new_end_date
FROM judged n LEFT JOIN stored o ON o.employee_id = n.employee_id AND o.s = n.s
WHERE n.is_new
