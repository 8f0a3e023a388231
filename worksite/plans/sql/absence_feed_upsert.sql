-- Current absence per employee and start date, with distinct valid reports.
WITH cur_abs AS (
  SELECT employee_id, substitute_id, s AS start_date, e AS end_date, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
    FROM (SELECT employee_id, substitute_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
rc AS (SELECT employee_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, count(*) AS n FROM (SELECT DISTINCT * FROM absences
       WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) IS NOT NULL AND (end_date IS NULL OR (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) IS NOT NULL)) GROUP BY 1, 2)
SELECT c.employee_id, c.start_date, c.end_date, c.substitute_id, c.recorded_at, rc.n::BIGINT AS report_count
FROM cur_abs c JOIN rc ON rc.employee_id = c.employee_id AND rc.s = c.start_date
