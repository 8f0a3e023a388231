-- Bookings hit by any report about an outage: the first report that hit, and
-- whether the current one still does.
WITH rep AS (SELECT item_id, s, coalesce(e, DATE '9999-12-31') AS e, recorded_at,
    row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
  FROM (SELECT DISTINCT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
  WHERE item_id IS NOT NULL AND s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)),
bk AS (SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, (CASE WHEN regexp_full_match(q.start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(q.start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(q.end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(q.end_date, '%Y-%m-%d')::DATE END) AS e
  FROM machine_reservations r JOIN machine_requirements q ON q.requirement_id = r.requirement_id)
SELECT rep.item_id, rep.s AS outage_start, bk.requirement_id, any_value(bk.subproject_id) AS subproject_id, min(rep.recorded_at) AS raised_at,
  CASE WHEN min(rn) = 1 THEN 'open' ELSE 'withdrawn' END AS status
FROM rep JOIN bk ON bk.item_id = rep.item_id AND bk.s <= rep.e AND bk.e >= rep.s
GROUP BY rep.item_id, rep.s, bk.requirement_id
