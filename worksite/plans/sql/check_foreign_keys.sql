-- Distinct child rows (list columns: row and entry) referencing no parent row.
SELECT 'subprojects.project_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM subprojects) x WHERE x.project_id IS NOT NULL AND x.project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'profession_requirements.subproject_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM profession_requirements) x WHERE x.subproject_id IS NOT NULL AND x.subproject_id NOT IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'profession_requirements.profession' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM profession_requirements) x WHERE x.profession IS NOT NULL AND x.profession NOT IN (SELECT profession FROM professions WHERE profession IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'employee_reservations.subproject_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_reservations) x WHERE x.subproject_id IS NOT NULL AND x.subproject_id NOT IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'absences.employee_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM absences) x WHERE x.employee_id IS NOT NULL AND x.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'absences.substitute_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM absences) x WHERE x.substitute_id IS NOT NULL AND x.substitute_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_items.model' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_items) x WHERE x.model IS NOT NULL AND x.model NOT IN (SELECT model FROM machine_models WHERE model IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_requirements.subproject_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_requirements) x WHERE x.subproject_id IS NOT NULL AND x.subproject_id NOT IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_requirements.model' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_requirements) x WHERE x.model IS NOT NULL AND x.model NOT IN (SELECT model FROM machine_models WHERE model IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_reservations.item_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_reservations) x WHERE x.item_id IS NOT NULL AND x.item_id NOT IN (SELECT item_id FROM machine_items WHERE item_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_reservations.requirement_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_reservations) x WHERE x.requirement_id IS NOT NULL AND x.requirement_id NOT IN (SELECT requirement_id FROM machine_requirements WHERE requirement_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'machine_outages.item_id' AS reference, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_outages) x WHERE x.item_id IS NOT NULL AND x.item_id NOT IN (SELECT item_id FROM machine_items WHERE item_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'subprojects.prerequisite_ids', (SELECT count(*) FROM (SELECT DISTINCT r.*, e FROM (SELECT DISTINCT * FROM subprojects) r, unnest(r.prerequisite_ids) u(e)) x WHERE x.e IS NOT NULL AND x.e NOT IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'employees.professions', (SELECT count(*) FROM (SELECT DISTINCT r.*, e FROM (SELECT DISTINCT * FROM employees) r, unnest(r.professions) u(e)) x WHERE x.e IS NOT NULL AND x.e NOT IN (SELECT profession FROM professions WHERE profession IS NOT NULL))::BIGINT
UNION ALL
SELECT 'employee_reservations.qualification', (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_reservations) b
  WHERE b.employee_id IS NOT NULL AND b.profession IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT employee_id, unnest(professions) AS profession FROM employees) q WHERE q.employee_id = b.employee_id AND q.profession = b.profession))::BIGINT
