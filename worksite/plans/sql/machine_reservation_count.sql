-- Distinct reservations per subproject, 0 when none.
SELECT s.subproject_id, (count(DISTINCT (r.item_id, r.requirement_id)) FILTER (WHERE r.item_id IS NOT NULL))::BIGINT AS n
FROM subprojects s
LEFT JOIN machine_requirements q ON q.subproject_id = s.subproject_id
LEFT JOIN machine_reservations r ON r.requirement_id = q.requirement_id
GROUP BY s.subproject_id
