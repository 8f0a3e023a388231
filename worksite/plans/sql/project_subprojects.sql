-- Subprojects of known projects as stored.
SELECT project_id, subproject_id, name, start_date, end_date FROM subprojects WHERE project_id IN (SELECT project_id FROM projects)
