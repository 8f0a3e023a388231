-- Padded, unpadded, invalid and null counts per text date column.
SELECT 'projects' AS table_name, 'start_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_null
FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'end_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_null
FROM projects
UNION ALL
SELECT 'subprojects' AS table_name, 'start_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_null
FROM subprojects
UNION ALL
SELECT 'subprojects' AS table_name, 'end_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_null
FROM subprojects
UNION ALL
SELECT 'absences' AS table_name, 'start_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_null
FROM absences
UNION ALL
SELECT 'absences' AS table_name, 'end_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_null
FROM absences
UNION ALL
SELECT 'machine_requirements' AS table_name, 'start_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_null
FROM machine_requirements
UNION ALL
SELECT 'machine_requirements' AS table_name, 'end_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_null
FROM machine_requirements
UNION ALL
SELECT 'machine_outages' AS table_name, 'start_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_null
FROM machine_outages
UNION ALL
SELECT 'machine_outages' AS table_name, 'end_date' AS column_name,
  count(*) FILTER (WHERE regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)::BIGINT AS n_padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS n_unpadded,
  count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_null
FROM machine_outages
