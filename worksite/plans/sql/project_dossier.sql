-- One summary row per project.
WITH b AS (SELECT s.project_id, count(*) AS nb, count(DISTINCT r.employee_id) AS ns FROM (SELECT DISTINCT subproject_id, profession, employee_id FROM employee_reservations) r JOIN subprojects s USING (subproject_id) GROUP BY 1),
m AS (SELECT s.project_id, count(*) AS nr, count(DISTINCT r.item_id) AS ni FROM (SELECT DISTINCT item_id, requirement_id FROM machine_reservations) r JOIN machine_requirements q USING (requirement_id) JOIN subprojects s ON s.subproject_id = q.subproject_id GROUP BY 1),
c AS (SELECT project_id, count(*) AS n FROM subprojects GROUP BY 1)
SELECT p.project_id, p.name, p.location, coalesce(c.n, 0)::BIGINT AS n_subprojects, coalesce(b.nb, 0)::BIGINT AS n_bookings, coalesce(b.ns, 0)::BIGINT AS n_staff,
  coalesce(m.nr, 0)::BIGINT AS n_reservations, coalesce(m.ni, 0)::BIGINT AS n_items
FROM projects p LEFT JOIN c USING (project_id) LEFT JOIN b USING (project_id) LEFT JOIN m USING (project_id)
