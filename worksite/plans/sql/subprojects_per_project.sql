-- Subprojects per project, projects without any left out.
SELECT p.project_id, p.name, count(*)::BIGINT AS n FROM projects p JOIN subprojects s ON s.project_id = p.project_id GROUP BY 1, 2
