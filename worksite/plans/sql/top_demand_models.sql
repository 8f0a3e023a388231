-- Twenty models with the most reserved item-days (ties by model).
WITH res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL),
days AS (SELECT DISTINCT r.item_id, d::DATE AS d FROM res_iv r, generate_series(r.s, r.e, INTERVAL 1 DAY) g(d) WHERE r.e >= r.s),
tot AS (SELECT i.model, count(*)::BIGINT AS reserved_days FROM days JOIN machine_items i ON i.item_id = days.item_id WHERE i.model IS NOT NULL GROUP BY i.model)
SELECT (row_number() OVER (ORDER BY reserved_days DESC, model))::INTEGER AS rank, model, reserved_days
FROM tot QUALIFY rank <= 20
