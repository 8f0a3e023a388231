-- Requirement ends aligned with the subproject end, patch rejected whole on a bad start.
WITH sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS ne FROM subprojects WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
t AS (SELECT q.requirement_id, q.subproject_id, q.model, (CASE WHEN regexp_full_match(q.start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(q.start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(q.end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(q.end_date, '%Y-%m-%d')::DATE END) AS oe, sp.ne
      FROM machine_requirements q JOIN sp ON sp.subproject_id = q.subproject_id),
ok AS (SELECT subproject_id, model, bool_and(s IS NOT NULL AND s <= ne) AS good FROM t GROUP BY 1, 2)
SELECT t.requirement_id, t.oe AS old_end_date, CASE WHEN ok.good THEN t.ne ELSE t.oe END AS new_end_date,
  CASE WHEN NOT ok.good THEN 'rejected' WHEN t.oe IS NOT DISTINCT FROM t.ne THEN 'unchanged' ELSE 'changed' END AS status
FROM t JOIN ok ON ok.subproject_id = t.subproject_id AND ok.model IS NOT DISTINCT FROM t.model
