-- Distinct bookings in known projects with the employee's smallest name.
WITH n AS (SELECT employee_id, min(name) AS name FROM employees GROUP BY 1)
SELECT s.project_id, b.subproject_id, b.employee_id, n.name, b.profession
FROM (SELECT DISTINCT subproject_id, profession, employee_id FROM employee_reservations) b
JOIN subprojects s ON s.subproject_id = b.subproject_id JOIN n ON n.employee_id = b.employee_id
WHERE s.project_id IN (SELECT project_id FROM projects)
