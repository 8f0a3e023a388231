-- Per profession and day: headcount asked by running subprojects, and
-- distinct people booked in that profession on running subprojects.
WITH sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects),
req AS (SELECT subproject_id, profession, max(required_amount) AS amt FROM profession_requirements WHERE required_amount > 0 GROUP BY 1, 2),
dem AS (SELECT req.profession, d::DATE AS day, sum(amt) AS demand FROM req JOIN sp ON sp.subproject_id = req.subproject_id,
  generate_series(sp.s, sp.e, INTERVAL 1 DAY) g(d) WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL GROUP BY 1, 2),
bk AS (SELECT r.profession, d::DATE AS day, count(DISTINCT r.employee_id) AS booked FROM (SELECT DISTINCT * FROM employee_reservations) r
  JOIN sp ON sp.subproject_id = r.subproject_id, generate_series(sp.s, sp.e, INTERVAL 1 DAY) g(d)
  WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL GROUP BY 1, 2)
SELECT dem.profession, dem.day, dem.demand::BIGINT AS demand, coalesce(bk.booked, 0)::BIGINT AS booked
FROM dem LEFT JOIN bk ON bk.profession = dem.profession AND bk.day = dem.day WHERE dem.demand > 0
