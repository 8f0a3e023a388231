-- Dependants starting before a known prerequisite ends.
WITH edges AS (
  SELECT DISTINCT x.p AS prereq, x.d AS dependant FROM (
    SELECT subproject_id AS d, unnest(prerequisite_ids) AS p FROM subprojects) x
  WHERE x.p IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL)),
sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects)
SELECT x.dependant AS dependant_id, count(DISTINCT x.prereq)::BIGINT AS n
FROM edges x JOIN sp d ON d.subproject_id = x.dependant JOIN sp p ON p.subproject_id = x.prereq
WHERE d.s IS NOT NULL AND p.e IS NOT NULL AND p.e > d.s GROUP BY 1
