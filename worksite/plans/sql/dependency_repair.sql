-- One-hop shift plus whether the target still violates afterwards.
WITH edges AS (
  SELECT DISTINCT x.p AS prereq, x.d AS dependant FROM (
    SELECT subproject_id AS d, unnest(prerequisite_ids) AS p FROM subprojects) x
  WHERE x.p IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL)),
sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects),
viol AS (SELECT x.dependant, count(DISTINCT x.prereq) AS n FROM edges x JOIN sp d ON d.subproject_id = x.dependant JOIN sp p ON p.subproject_id = x.prereq
         WHERE d.s IS NOT NULL AND p.e IS NOT NULL AND p.e > d.s GROUP BY 1),
latest AS (SELECT x.dependant, max(p.e) AS ns FROM edges x JOIN sp p ON p.subproject_id = x.prereq WHERE p.e IS NOT NULL GROUP BY 1),
shift AS (SELECT t.subproject_id, l.ns AS new_start, (l.ns + (t.e - t.s)::INTEGER)::DATE AS new_end, v.n
          FROM viol v JOIN sp t ON t.subproject_id = v.dependant JOIN latest l ON l.dependant = v.dependant WHERE t.s IS NOT NULL AND t.e IS NOT NULL),
nd AS (SELECT sp.subproject_id, coalesce(shift.new_start, sp.s) AS s, coalesce(shift.new_end, sp.e) AS e FROM sp LEFT JOIN shift USING (subproject_id))
SELECT shift.subproject_id, shift.new_start, shift.new_end, shift.n::BIGINT AS n_before,
  EXISTS (SELECT 1 FROM edges x JOIN nd p ON p.subproject_id = x.prereq WHERE x.dependant = shift.subproject_id AND p.e IS NOT NULL AND p.e > shift.new_start) AS still_violated
FROM shift
