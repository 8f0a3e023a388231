-- Projects with subprojects outside their dates.
WITH p AS (SELECT project_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM projects),
sp AS (SELECT project_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects)
SELECT p.project_id, count(*)::BIGINT AS n_outside, greatest(max(p.s - sp.s), 0)::BIGINT AS max_days_early, greatest(max(sp.e - p.e), 0)::BIGINT AS max_days_late
FROM p JOIN sp ON sp.project_id = p.project_id
WHERE p.s IS NOT NULL AND p.e IS NOT NULL AND sp.s IS NOT NULL AND sp.e IS NOT NULL AND (sp.s < p.s OR sp.e > p.e)
GROUP BY 1
