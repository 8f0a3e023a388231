-- Distinct reports per UTC day opening and closing outages, and items reported.
WITH r AS (SELECT DISTINCT * FROM machine_outages)
SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_open,
  count(*) FILTER (WHERE end_date IS NOT NULL)::BIGINT AS n_closed, count(DISTINCT item_id)::BIGINT AS n_items
FROM r GROUP BY 1
