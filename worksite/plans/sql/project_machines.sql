-- Distinct reservations in known projects with the requirement's model.
SELECT s.project_id, q.subproject_id, r.requirement_id, q.model, r.item_id
FROM (SELECT DISTINCT item_id, requirement_id FROM machine_reservations) r
JOIN machine_requirements q ON q.requirement_id = r.requirement_id JOIN subprojects s ON s.subproject_id = q.subproject_id
WHERE s.project_id IN (SELECT project_id FROM projects)
