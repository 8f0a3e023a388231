-- Every model text used by items or requirements, flagged 1 if catalogued.
SELECT u.model, (CASE WHEN EXISTS (SELECT 1 FROM machine_models m WHERE m.model = u.model) THEN 1 ELSE 0 END)::BIGINT AS n
FROM (SELECT model FROM machine_items UNION SELECT model FROM machine_requirements) u
WHERE u.model IS NOT NULL
