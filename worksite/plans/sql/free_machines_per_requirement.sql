-- Items of a requirement's model, and those without a reservation or current
-- outage that overlaps its dates.
WITH q AS (SELECT requirement_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements),
cur_out AS (
  SELECT item_id, s, e FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
busy AS (SELECT r.item_id, q.s, q.e FROM machine_reservations r JOIN q ON q.requirement_id = r.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL
  UNION SELECT item_id, s, coalesce(e, DATE '9999-12-31') FROM cur_out)
SELECT q.requirement_id, count(DISTINCT i.item_id)::BIGINT AS n_items,
  count(DISTINCT i.item_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.item_id = i.item_id AND b.s <= q.e AND b.e >= q.s))::BIGINT AS n_free
FROM (SELECT DISTINCT * FROM q) q LEFT JOIN machine_items i ON i.model = q.model WHERE q.s <= q.e GROUP BY q.requirement_id
