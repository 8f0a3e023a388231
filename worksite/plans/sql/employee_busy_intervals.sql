-- Booked, absent and standing-in periods per employee.
WITH cur_abs AS (
  SELECT employee_id, substitute_id, s AS start_date, e AS end_date, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
    FROM (SELECT employee_id, substitute_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), busy AS (
  SELECT DISTINCT r.employee_id, sp.s AS start_date, sp.e AS end_date
  FROM employee_reservations r JOIN (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects) sp
  ON r.subproject_id = sp.subproject_id WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL AND r.employee_id IS NOT NULL
  UNION SELECT employee_id, start_date, end_date FROM cur_abs WHERE employee_id IS NOT NULL
  UNION SELECT substitute_id, start_date, end_date FROM cur_abs WHERE substitute_id IS NOT NULL)
SELECT employee_id, start_date, end_date FROM busy
