-- Per model and day: units asked by running requirements, distinct items
-- reserved against the model's running requirements, and the unfilled rest.
WITH q AS (SELECT requirement_id, model, required_amount AS amt, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_requirements),
v AS (SELECT * FROM q WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s AND amt > 0),
dem AS (SELECT v.model, x::DATE AS day, sum(amt) AS demand FROM v, generate_series(v.s, v.e, INTERVAL 1 DAY) g(x) GROUP BY 1, 2),
res AS (SELECT v.model, x::DATE AS day, count(DISTINCT r.item_id) AS reserved
        FROM (SELECT DISTINCT item_id, requirement_id FROM machine_reservations) r JOIN v ON v.requirement_id = r.requirement_id,
        generate_series(v.s, v.e, INTERVAL 1 DAY) g(x) GROUP BY 1, 2)
SELECT dem.model, dem.day, dem.demand::BIGINT AS demand, coalesce(res.reserved, 0)::BIGINT AS reserved,
  greatest(dem.demand - coalesce(res.reserved, 0), 0)::BIGINT AS unfilled
FROM dem LEFT JOIN res ON res.model = dem.model AND res.day = dem.day WHERE dem.demand > 0
