-- Day by day: headcount asked for, holders not on leave, and the scarcest
-- day with demand per profession and year.
WITH sp AS (SELECT subproject_id, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM subprojects),
req AS (SELECT subproject_id, profession, max(required_amount) AS amt FROM profession_requirements WHERE required_amount > 0 GROUP BY 1, 2),
dem AS (SELECT req.profession, d::DATE AS day, sum(amt)::BIGINT AS demand FROM req JOIN sp ON sp.subproject_id = req.subproject_id,
  generate_series(sp.s, sp.e, INTERVAL 1 DAY) g(d) WHERE sp.s IS NOT NULL AND sp.e IS NOT NULL GROUP BY 1, 2),
q AS (SELECT DISTINCT employee_id, unnest(professions) AS profession FROM employees WHERE employee_id IS NOT NULL),
cur_abs AS (
  SELECT employee_id, s, coalesce(e, DATE '2060-12-31') AS e FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT employee_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences) a
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
away AS (SELECT q.profession, d::DATE AS day, count(DISTINCT q.employee_id) AS n FROM cur_abs a JOIN q ON q.employee_id = a.employee_id,
  generate_series(a.s, a.e, INTERVAL 1 DAY) g(d) GROUP BY 1, 2),
holders AS (SELECT profession, count(*) AS n FROM q GROUP BY 1),
days AS (SELECT dem.profession, year(dem.day)::INTEGER AS year, dem.day, demand, (coalesce(h.n, 0) - coalesce(away.n, 0))::BIGINT AS supply
  FROM dem LEFT JOIN holders h ON h.profession = dem.profession LEFT JOIN away ON away.profession = dem.profession AND away.day = dem.day
  WHERE dem.profession IN (SELECT profession FROM professions))
SELECT profession, year, day AS peak_day, demand, supply, greatest(demand - supply, 0)::BIGINT AS to_hire FROM days
QUALIFY row_number() OVER (PARTITION BY profession, year ORDER BY demand - supply DESC, day) = 1
