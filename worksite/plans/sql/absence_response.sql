-- Per current absence that leaves roles empty: roles, roles with a free
-- colleague, and the stored or newly chosen substitute.
WITH cur_abs AS (
  SELECT employee_id, substitute_id, s AS start_date, e AS end_date, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
    FROM (SELECT employee_id, substitute_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), busy AS (
  SELECT DISTINCT r.employee_id, sp.s AS start_date, sp.e AS end_date
  FROM employee_reservations r JOIN (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects) sp
  ON r.subproject_id = sp.subproject_id WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL AND r.employee_id IS NOT NULL
  UNION SELECT employee_id, start_date, end_date FROM cur_abs WHERE employee_id IS NOT NULL
  UNION SELECT substitute_id, start_date, end_date FROM cur_abs WHERE substitute_id IS NOT NULL),
q AS (SELECT DISTINCT employee_id, unnest(professions) AS profession FROM employees),
imp AS (
  SELECT DISTINCT a.employee_id, a.start_date AS absence_start, a.end_date AS absence_end, a.substitute_id, r.subproject_id, r.profession
  FROM cur_abs a JOIN employee_reservations r ON r.employee_id = a.employee_id
  JOIN (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects) sp ON sp.subproject_id = r.subproject_id
  WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL AND sp.s <= coalesce(a.end_date, DATE '9999-12-31') AND sp.e >= a.start_date),
cand AS (
  SELECT imp.employee_id, imp.absence_start, imp.subproject_id, imp.profession, min(q.employee_id) AS first_c
  FROM imp JOIN q ON q.profession = imp.profession AND q.employee_id <> imp.employee_id
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.employee_id = q.employee_id
      AND b.start_date <= coalesce(imp.absence_end, DATE '9999-12-31') AND (b.end_date IS NULL OR b.end_date >= imp.absence_start))
  GROUP BY 1, 2, 3, 4)
SELECT imp.employee_id, imp.absence_start AS start_date, count(*)::BIGINT AS n_roles,
  count(cand.first_c)::BIGINT AS n_covered,
  coalesce(max(imp.substitute_id), CASE WHEN max(imp.substitute_id) IS NULL THEN min(cand.first_c) END) AS substitute_id,
  (max(imp.substitute_id) IS NULL AND min(cand.first_c) IS NOT NULL) AS chosen
FROM imp LEFT JOIN cand USING (employee_id, absence_start, subproject_id, profession)
GROUP BY imp.employee_id, imp.absence_start
