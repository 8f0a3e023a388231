-- Projects whose latest valid subproject end is after their own end.
WITH p AS (SELECT project_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM projects),
l AS (SELECT project_id, max((CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END)) AS ne FROM subprojects GROUP BY 1)
SELECT p.project_id, p.e AS old_end, l.ne AS new_end FROM p JOIN l USING (project_id)
WHERE p.s IS NOT NULL AND p.e IS NOT NULL AND l.ne > p.e
