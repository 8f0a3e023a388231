-- Required headcount against distinct people booked.
WITH req AS (SELECT subproject_id, profession, max(required_amount) AS required FROM profession_requirements WHERE required_amount > 0 GROUP BY 1, 2),
bk AS (SELECT subproject_id, profession, count(DISTINCT employee_id) AS booked FROM employee_reservations GROUP BY 1, 2)
SELECT req.subproject_id, req.profession, req.required::BIGINT AS required, coalesce(bk.booked, 0)::BIGINT AS booked,
  greatest(req.required - coalesce(bk.booked, 0), 0)::BIGINT AS shortfall, greatest(coalesce(bk.booked, 0) - req.required, 0)::BIGINT AS surplus
FROM req LEFT JOIN bk USING (subproject_id, profession)
