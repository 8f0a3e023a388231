-- Keys held by differing rows (feeds: tied latest reports) and surplus copies.
SELECT 'projects' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, project_id AS k0 FROM projects WHERE project_id IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM projects) - (SELECT count(*) FROM (SELECT DISTINCT * FROM projects)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'subprojects' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, subproject_id AS k0 FROM subprojects WHERE subproject_id IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM subprojects) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subprojects)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'employees' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, employee_id AS k0 FROM employees WHERE employee_id IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'professions' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, profession AS k0 FROM professions WHERE profession IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM professions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM professions)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'profession_requirements' AS table_name, (SELECT count(*) FROM (SELECT k0, k1 FROM (SELECT DISTINCT *, subproject_id AS k0, profession AS k1 FROM profession_requirements WHERE subproject_id IS NOT NULL AND profession IS NOT NULL) d GROUP BY k0, k1 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM profession_requirements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profession_requirements)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'employee_reservations' AS table_name, (SELECT count(*) FROM (SELECT k0, k1, k2 FROM (SELECT DISTINCT *, subproject_id AS k0, profession AS k1, employee_id AS k2 FROM employee_reservations WHERE subproject_id IS NOT NULL AND profession IS NOT NULL AND employee_id IS NOT NULL) d GROUP BY k0, k1, k2 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM employee_reservations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_reservations)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'absences' AS table_name, (SELECT count(*) FROM (SELECT k0, k1 FROM (SELECT k0, k1 FROM (SELECT DISTINCT *, employee_id AS k0, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS k1 FROM absences WHERE employee_id IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL) d
            QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY k0, k1)) q GROUP BY k0, k1 HAVING count(*) > 1) z)::BIGINT AS conflicting_keys, ((SELECT count(*) FROM absences) - (SELECT count(*) FROM (SELECT DISTINCT * FROM absences)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'machine_models' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, model AS k0 FROM machine_models WHERE model IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM machine_models) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_models)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'machine_items' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, item_id AS k0 FROM machine_items WHERE item_id IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM machine_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_items)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'machine_requirements' AS table_name, (SELECT count(*) FROM (SELECT k0 FROM (SELECT DISTINCT *, requirement_id AS k0 FROM machine_requirements WHERE requirement_id IS NOT NULL) d GROUP BY k0 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM machine_requirements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_requirements)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'machine_reservations' AS table_name, (SELECT count(*) FROM (SELECT k0, k1 FROM (SELECT DISTINCT *, item_id AS k0, requirement_id AS k1 FROM machine_reservations WHERE item_id IS NOT NULL AND requirement_id IS NOT NULL) d GROUP BY k0, k1 HAVING count(*) > 1))::BIGINT AS conflicting_keys, ((SELECT count(*) FROM machine_reservations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_reservations)))::BIGINT AS surplus_copies
UNION ALL
SELECT 'machine_outages' AS table_name, (SELECT count(*) FROM (SELECT k0, k1 FROM (SELECT k0, k1 FROM (SELECT DISTINCT *, item_id AS k0, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS k1 FROM machine_outages WHERE item_id IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL) d
            QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY k0, k1)) q GROUP BY k0, k1 HAVING count(*) > 1) z)::BIGINT AS conflicting_keys, ((SELECT count(*) FROM machine_outages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_outages)))::BIGINT AS surplus_copies
