-- Subprojects whose project exists.
SELECT subproject_id, project_id FROM subprojects WHERE project_id IN (SELECT project_id FROM projects)
