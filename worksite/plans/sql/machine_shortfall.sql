-- Units asked for against distinct items reserved, and wrong-model items.
SELECT q.requirement_id, q.required_amount,
  count(DISTINCT r.item_id)::BIGINT AS reserved,
  greatest(q.required_amount - count(DISTINCT r.item_id), 0)::BIGINT AS shortfall,
  count(DISTINCT r.item_id) FILTER (WHERE EXISTS (SELECT 1 FROM machine_items i WHERE i.item_id = r.item_id AND (i.model IS NULL OR i.model <> q.model)))::BIGINT AS wrong_model
FROM machine_requirements q LEFT JOIN machine_reservations r ON r.requirement_id = q.requirement_id
WHERE q.required_amount > 0
GROUP BY q.requirement_id, q.required_amount
