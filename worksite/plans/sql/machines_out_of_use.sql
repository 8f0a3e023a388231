-- Current outages covering 2024-06-15, with the item's model.
WITH cur_out AS (
  SELECT item_id, s AS start_date, e AS end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, s ORDER BY recorded_at DESC, coalesce(e, DATE '9999-12-31') DESC) AS rn
    FROM (SELECT item_id, recorded_at, end_date AS et, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM machine_outages) o
    WHERE s IS NOT NULL AND (et IS NULL OR e IS NOT NULL)) WHERE rn = 1)
SELECT o.item_id, o.start_date, o.end_date, i.model
FROM cur_out o LEFT JOIN machine_items i ON i.item_id = o.item_id
WHERE o.start_date <= DATE '2024-06-15' AND (o.end_date IS NULL OR o.end_date >= DATE '2024-06-15')
