-- Distinct rows (feeds: single current report) breaking each value rule.
SELECT 'projects' AS table_name, 'end_after_start' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM projects) x WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))::BIGINT AS violations
UNION ALL
SELECT 'subprojects' AS table_name, 'end_after_start' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM subprojects) x WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))::BIGINT AS violations
UNION ALL
SELECT 'absences' AS table_name, 'end_after_start' AS rule, (SELECT count(*) FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY employee_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END)) AS n_latest FROM (
      SELECT * FROM (SELECT DISTINCT * FROM absences WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL) d
      QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY employee_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))) l) WHERE n_latest = 1) x WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))::BIGINT AS violations
UNION ALL
SELECT 'machine_requirements' AS table_name, 'end_after_start' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_requirements) x WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))::BIGINT AS violations
UNION ALL
SELECT 'machine_outages' AS table_name, 'end_after_start' AS rule, (SELECT count(*) FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY item_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END)) AS n_latest FROM (
      SELECT * FROM (SELECT DISTINCT * FROM machine_outages WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL) d
      QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY item_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))) l) WHERE n_latest = 1) x WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END))::BIGINT AS violations
UNION ALL
SELECT 'profession_requirements' AS table_name, 'amount_positive' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM profession_requirements) x WHERE required_amount <= 0)::BIGINT AS violations
UNION ALL
SELECT 'machine_requirements' AS table_name, 'amount_positive' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_requirements) x WHERE required_amount <= 0)::BIGINT AS violations
UNION ALL
SELECT 'machine_models' AS table_name, 'size_positive' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_models) x WHERE size <= 0)::BIGINT AS violations
UNION ALL
SELECT 'machine_models' AS table_name, 'energy_positive' AS rule, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_models) x WHERE energy_consumption <= 0)::BIGINT AS violations
