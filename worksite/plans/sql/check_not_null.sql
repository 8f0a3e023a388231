-- Nulls per required column, raw rows.
SELECT 'projects' AS table_name, 'project_id' AS column_name, count(*) FILTER (WHERE project_id IS NULL)::BIGINT AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL)::BIGINT AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS violations FROM projects
UNION ALL
SELECT 'subprojects' AS table_name, 'subproject_id' AS column_name, count(*) FILTER (WHERE subproject_id IS NULL)::BIGINT AS violations FROM subprojects
UNION ALL
SELECT 'subprojects' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM subprojects
UNION ALL
SELECT 'subprojects' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS violations FROM subprojects
UNION ALL
SELECT 'subprojects' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS violations FROM subprojects
UNION ALL
SELECT 'subprojects' AS table_name, 'project_id' AS column_name, count(*) FILTER (WHERE project_id IS NULL)::BIGINT AS violations FROM subprojects
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL)::BIGINT AS violations FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM employees
UNION ALL
SELECT 'profession_requirements' AS table_name, 'subproject_id' AS column_name, count(*) FILTER (WHERE subproject_id IS NULL)::BIGINT AS violations FROM profession_requirements
UNION ALL
SELECT 'profession_requirements' AS table_name, 'profession' AS column_name, count(*) FILTER (WHERE profession IS NULL)::BIGINT AS violations FROM profession_requirements
UNION ALL
SELECT 'profession_requirements' AS table_name, 'required_amount' AS column_name, count(*) FILTER (WHERE required_amount IS NULL)::BIGINT AS violations FROM profession_requirements
UNION ALL
SELECT 'employee_reservations' AS table_name, 'subproject_id' AS column_name, count(*) FILTER (WHERE subproject_id IS NULL)::BIGINT AS violations FROM employee_reservations
UNION ALL
SELECT 'employee_reservations' AS table_name, 'profession' AS column_name, count(*) FILTER (WHERE profession IS NULL)::BIGINT AS violations FROM employee_reservations
UNION ALL
SELECT 'employee_reservations' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL)::BIGINT AS violations FROM employee_reservations
UNION ALL
SELECT 'absences' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL)::BIGINT AS violations FROM absences
UNION ALL
SELECT 'absences' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS violations FROM absences
UNION ALL
SELECT 'machine_items' AS table_name, 'item_id' AS column_name, count(*) FILTER (WHERE item_id IS NULL)::BIGINT AS violations FROM machine_items
UNION ALL
SELECT 'machine_items' AS table_name, 'model' AS column_name, count(*) FILTER (WHERE model IS NULL)::BIGINT AS violations FROM machine_items
UNION ALL
SELECT 'machine_requirements' AS table_name, 'requirement_id' AS column_name, count(*) FILTER (WHERE requirement_id IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'subproject_id' AS column_name, count(*) FILTER (WHERE subproject_id IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'model' AS column_name, count(*) FILTER (WHERE model IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'required_amount' AS column_name, count(*) FILTER (WHERE required_amount IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS violations FROM machine_requirements
UNION ALL
SELECT 'machine_reservations' AS table_name, 'item_id' AS column_name, count(*) FILTER (WHERE item_id IS NULL)::BIGINT AS violations FROM machine_reservations
UNION ALL
SELECT 'machine_reservations' AS table_name, 'requirement_id' AS column_name, count(*) FILTER (WHERE requirement_id IS NULL)::BIGINT AS violations FROM machine_reservations
UNION ALL
SELECT 'machine_outages' AS table_name, 'item_id' AS column_name, count(*) FILTER (WHERE item_id IS NULL)::BIGINT AS violations FROM machine_outages
UNION ALL
SELECT 'machine_outages' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS violations FROM machine_outages
UNION ALL
SELECT 'professions' AS table_name, 'profession' AS column_name, count(*) FILTER (WHERE profession IS NULL)::BIGINT AS violations FROM professions
UNION ALL
SELECT 'machine_models' AS table_name, 'model' AS column_name, count(*) FILTER (WHERE model IS NULL)::BIGINT AS violations FROM machine_models
