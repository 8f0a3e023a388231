-- One-hop dependants of every known subproject.
WITH edges AS (
  SELECT DISTINCT x.p AS prereq, x.d AS dependant FROM (
    SELECT subproject_id AS d, unnest(prerequisite_ids) AS p FROM subprojects) x
  WHERE x.p IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL))
SELECT prereq AS subproject_id, dependant AS dependant_id FROM edges
