-- People booked on two subprojects with overlapping dates.
WITH bk AS (
  SELECT DISTINCT r.employee_id, r.subproject_id, sp.s, sp.e FROM employee_reservations r
  JOIN (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects) sp ON sp.subproject_id = r.subproject_id
  WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL)
SELECT a.employee_id, a.subproject_id AS subproject_a, b.subproject_id AS subproject_b,
  (least(a.e, b.e) - greatest(a.s, b.s) + 1)::BIGINT AS overlap_days
FROM bk a JOIN bk b ON a.employee_id = b.employee_id AND a.subproject_id < b.subproject_id
WHERE least(a.e, b.e) >= greatest(a.s, b.s)
