-- Holders, requirement keys, total required and bookings per profession.
WITH h AS (SELECT profession, count(DISTINCT employee_id) AS n FROM (SELECT employee_id, unnest(professions) AS profession FROM employees) WHERE employee_id IS NOT NULL GROUP BY 1),
k AS (SELECT subproject_id, profession, max(CASE WHEN required_amount > 0 THEN required_amount END) AS amt FROM profession_requirements WHERE subproject_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT profession, count(*) AS n, coalesce(sum(amt), 0) AS tot FROM k GROUP BY 1),
b AS (SELECT profession, count(*) AS n FROM (SELECT DISTINCT subproject_id, profession, employee_id FROM employee_reservations) GROUP BY 1)
SELECT p.profession, coalesce(h.n, 0)::BIGINT AS n_holders, coalesce(r.n, 0)::BIGINT AS n_requirements,
  coalesce(r.tot, 0)::BIGINT AS total_required, coalesce(b.n, 0)::BIGINT AS n_bookings
FROM professions p LEFT JOIN h USING (profession) LEFT JOIN r USING (profession) LEFT JOIN b USING (profession)
