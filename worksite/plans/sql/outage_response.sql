-- Per current outage that hits reservations: hits, replaceable hits,
-- subprojects hit and the work waiting directly on them.
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL), edges AS (
  SELECT DISTINCT x.p AS prereq, x.d AS dependant FROM (
    SELECT subproject_id AS d, unnest(prerequisite_ids) AS p FROM subprojects) x
  WHERE x.p IN (SELECT subproject_id FROM subprojects WHERE subproject_id IS NOT NULL)),
imp AS (
  SELECT DISTINCT o.item_id, o.start_date AS outage_start, r.requirement_id, r.subproject_id,
         greatest(o.start_date, r.s) AS ws, least(coalesce(o.end_date, r.e), r.e) AS we
  FROM cur_out o JOIN res_iv r ON o.item_id = r.item_id
  WHERE r.s <= coalesce(o.end_date, DATE '9999-12-31') AND r.e >= o.start_date),
kind AS (SELECT i.item_id, m.description FROM machine_items i JOIN machine_models m ON i.model = m.model WHERE m.description IS NOT NULL),
busy AS (SELECT item_id, s, e FROM res_iv UNION ALL SELECT item_id, start_date, end_date FROM cur_out),
repl AS (
  SELECT DISTINCT imp.item_id, imp.outage_start, imp.requirement_id
  FROM imp JOIN kind k ON imp.item_id = k.item_id JOIN kind c ON c.description = k.description AND c.item_id <> imp.item_id
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.item_id = c.item_id AND b.s <= imp.we AND (b.e IS NULL OR b.e >= imp.ws))),
hit AS (SELECT DISTINCT item_id, outage_start, subproject_id FROM imp),
waiting AS (
  SELECT h.item_id, h.outage_start, count(DISTINCT x.dependant) AS n
  FROM hit h JOIN edges x ON x.prereq = h.subproject_id
  WHERE NOT EXISTS (SELECT 1 FROM hit h2 WHERE h2.item_id = h.item_id AND h2.outage_start = h.outage_start AND h2.subproject_id = x.dependant)
  GROUP BY 1, 2)
SELECT imp.item_id, imp.outage_start, count(*)::BIGINT AS n_reservations,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM repl WHERE repl.item_id = imp.item_id AND repl.outage_start = imp.outage_start AND repl.requirement_id = imp.requirement_id))::BIGINT AS n_replaceable,
  count(DISTINCT imp.subproject_id)::BIGINT AS n_subprojects,
  coalesce(max(w.n), 0)::BIGINT AS n_dependants
FROM imp LEFT JOIN waiting w ON w.item_id = imp.item_id AND w.outage_start = imp.outage_start
GROUP BY imp.item_id, imp.outage_start
