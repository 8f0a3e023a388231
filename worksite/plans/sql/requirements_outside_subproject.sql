-- Requirements starting before or ending after their subproject.
WITH q AS (SELECT requirement_id, subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements),
sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects)
SELECT q.requirement_id, q.subproject_id, greatest(sp.s - q.s, 0)::BIGINT AS days_before, greatest(q.e - sp.e, 0)::BIGINT AS days_after
FROM q JOIN sp ON q.subproject_id = sp.subproject_id
WHERE q.s IS NOT NULL AND q.e IS NOT NULL AND sp.s IS NOT NULL AND sp.e IS NOT NULL AND (q.s < sp.s OR q.e > sp.e)
