-- Free items of the same kind over each outage/requirement clash window.
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1), res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL),
imp AS (
  SELECT DISTINCT o.item_id, o.start_date AS outage_start, r.requirement_id,
         greatest(o.start_date, r.s) AS window_start, least(coalesce(o.end_date, r.e), r.e) AS window_end
  FROM cur_out o JOIN res_iv r ON o.item_id = r.item_id
  WHERE r.s <= coalesce(o.end_date, DATE '9999-12-31') AND r.e >= o.start_date),
kind AS (SELECT i.item_id, m.description FROM machine_items i JOIN machine_models m ON i.model = m.model WHERE m.description IS NOT NULL),
busy AS (SELECT item_id, s, e FROM res_iv UNION ALL SELECT item_id, start_date, end_date FROM cur_out),
cand AS (
  SELECT imp.item_id, imp.outage_start, imp.requirement_id, c.item_id AS cand_id
  FROM imp JOIN kind k ON imp.item_id = k.item_id JOIN kind c ON c.description = k.description AND c.item_id <> imp.item_id
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.item_id = c.item_id
                    AND b.s <= imp.window_end AND (b.e IS NULL OR b.e >= imp.window_start)))
SELECT imp.item_id, imp.outage_start, imp.requirement_id, imp.window_start, imp.window_end,
       count(cand.cand_id)::BIGINT AS n_candidates, min(cand.cand_id) AS first_candidate
FROM imp LEFT JOIN cand ON imp.item_id = cand.item_id AND imp.outage_start = cand.outage_start AND imp.requirement_id = cand.requirement_id
GROUP BY ALL
