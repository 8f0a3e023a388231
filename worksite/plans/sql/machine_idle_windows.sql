-- Runs of at least 7 days in 2019-01-01..2026-12-31 with no reservation
-- (requirement with valid dates) and no current outage, day by day.
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL),
busy AS (SELECT item_id, s, e FROM res_iv UNION ALL SELECT item_id, start_date, end_date FROM cur_out),
busy_days AS (
  SELECT DISTINCT item_id, x::DATE AS d FROM busy,
    generate_series(greatest(s, DATE '2019-01-01'), least(coalesce(e, DATE '2026-12-31'), DATE '2026-12-31'), INTERVAL 1 DAY) g(x)
  WHERE coalesce(e, DATE '2026-12-31') >= s),
items AS (SELECT DISTINCT item_id FROM machine_items WHERE item_id IS NOT NULL),
free AS (
  SELECT i.item_id, x::DATE AS d FROM items i, generate_series(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(x)
  WHERE NOT EXISTS (SELECT 1 FROM busy_days b WHERE b.item_id = i.item_id AND b.d = x::DATE)),
runs AS (SELECT item_id, d, d - (row_number() OVER (PARTITION BY item_id ORDER BY d))::INTEGER AS grp FROM free)
SELECT item_id, min(d) AS gap_start, max(d) AS gap_end, count(*)::BIGINT AS days
FROM runs GROUP BY item_id, grp HAVING count(*) >= 7
