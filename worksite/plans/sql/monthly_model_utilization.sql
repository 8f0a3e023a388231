-- Reserved item-days per model and month over the model's fleet.
WITH res_iv AS (
  SELECT DISTINCT r.item_id, r.requirement_id, q.subproject_id, q.model, q.s, q.e
  FROM machine_reservations r JOIN (SELECT requirement_id, subproject_id, model, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements) q
  ON r.requirement_id = q.requirement_id WHERE q.s IS NOT NULL AND q.e IS NOT NULL),
days AS (SELECT DISTINCT r.item_id, d::DATE AS d FROM res_iv r, generate_series(r.s, r.e, INTERVAL 1 DAY) g(d) WHERE r.e >= r.s),
fleet AS (SELECT model, count(DISTINCT item_id) AS n_items FROM machine_items WHERE model IS NOT NULL GROUP BY model)
SELECT i.model, date_trunc('month', days.d)::DATE AS month, count(*)::BIGINT AS reserved_days, f.n_items::BIGINT AS n_items,
       count(*) / (f.n_items * day(last_day(date_trunc('month', days.d))))::DOUBLE AS utilization
FROM days JOIN machine_items i ON i.item_id = days.item_id JOIN fleet f ON f.model = i.model
GROUP BY i.model, date_trunc('month', days.d), f.n_items
