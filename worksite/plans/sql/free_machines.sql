-- Items with no reservation (requirement with valid dates) and no current
-- outage overlapping 2024-06-01..2024-06-30.
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL),
blocked AS (
  SELECT item_id FROM res_iv WHERE s <= DATE '2024-06-30' AND e >= DATE '2024-06-01'
  UNION SELECT item_id FROM cur_out WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date >= DATE '2024-06-01'))
SELECT i.item_id, i.model FROM machine_items i
WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.item_id = i.item_id)
