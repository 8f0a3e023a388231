-- Distinct items per non-null model.
SELECT model, count(DISTINCT item_id)::BIGINT AS n FROM machine_items WHERE model IS NOT NULL GROUP BY model
