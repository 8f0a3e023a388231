-- Booked, absent and both days per employee and year, 2018-2028.
WITH cur_abs AS (
  SELECT employee_id, substitute_id, s AS start_date, e AS end_date, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC, substitute_id DESC NULLS LAST) AS rn
    FROM (SELECT employee_id, substitute_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
bd AS (SELECT DISTINCT r.employee_id, d::DATE AS d FROM employee_reservations r
  JOIN (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects) sp ON sp.subproject_id = r.subproject_id,
  generate_series(sp.s, sp.e, INTERVAL 1 DAY) g(d) WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL AND sp.e >= sp.s),
ad AS (SELECT DISTINCT employee_id, d::DATE AS d FROM (SELECT employee_id, start_date AS s, coalesce(end_date, greatest(DATE '2026-12-31', start_date)) AS e FROM cur_abs) a,
  generate_series(a.s, a.e, INTERVAL 1 DAY) g(d) WHERE a.e >= a.s),
alld AS (SELECT employee_id, d, max(k = 'b')::INT AS b, max(k = 'a')::INT AS a FROM (SELECT *, 'b' AS k FROM bd UNION ALL SELECT *, 'a' FROM ad) GROUP BY 1, 2)
SELECT employee_id, year(d)::INTEGER AS year, sum(b)::BIGINT AS booked_days, sum(a)::BIGINT AS absent_days, sum(a * b)::BIGINT AS both_days
FROM alld WHERE year(d) BETWEEN 2018 AND 2028 GROUP BY 1, 2
