-- Yearly outage item-days per model (days counted once per item).
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1),
iv AS (SELECT item_id, start_date AS s, coalesce(end_date, greatest(DATE '2026-12-31', start_date)) AS e FROM cur_out),
days AS (SELECT DISTINCT iv.item_id, d::DATE AS d FROM iv, generate_series(iv.s, iv.e, INTERVAL 1 DAY) g(d) WHERE iv.e >= iv.s)
SELECT i.model, year(days.d)::INTEGER AS year, count(*)::BIGINT AS outage_days, count(DISTINCT days.item_id)::BIGINT AS n_items
FROM days JOIN machine_items i ON i.item_id = days.item_id WHERE i.model IS NOT NULL
GROUP BY 1, 2
