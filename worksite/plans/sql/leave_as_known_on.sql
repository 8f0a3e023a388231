-- Replays the reports: for every day, the current report of each leave among
-- those recorded by the end of that day, against the current report of all.
WITH rep AS (SELECT * FROM (SELECT employee_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM absences)
  WHERE employee_id IS NOT NULL AND s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)),
days AS (SELECT d::DATE AS day FROM generate_series(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)),
told AS (SELECT day, employee_id, s, arg_max(coalesce(e, DATE '9999-12-31'), (recorded_at, coalesce(e, DATE '9999-12-31'))) AS e
  FROM days JOIN rep ON rep.recorded_at::TIMESTAMP < day + INTERVAL 1 DAY AND s <= day GROUP BY 1, 2, 3),
known AS (SELECT DISTINCT day, employee_id FROM told WHERE e >= day),
last AS (SELECT employee_id, s, arg_max(coalesce(e, DATE '9999-12-31'), (recorded_at, coalesce(e, DATE '9999-12-31'))) AS e FROM rep GROUP BY 1, 2),
actual AS (SELECT DISTINCT day, employee_id FROM days JOIN last ON s <= day AND e >= day),
people AS (SELECT day, k.employee_id AS k, a.employee_id AS a FROM known k FULL JOIN actual a USING (day, employee_id))
SELECT days.day, count(k)::BIGINT AS known, count(a)::BIGINT AS actual, count(a) FILTER (WHERE k IS NULL)::BIGINT AS unreported,
  count(k) FILTER (WHERE a IS NULL)::BIGINT AS mistaken
FROM days LEFT JOIN people ON people.day = days.day GROUP BY days.day
