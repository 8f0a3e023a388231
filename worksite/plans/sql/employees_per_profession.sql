-- Distinct holders per profession text, ordered by profession.
SELECT profession, count(DISTINCT employee_id)::BIGINT AS n
FROM (SELECT employee_id, unnest(professions) AS profession FROM employees)
WHERE profession IS NOT NULL AND employee_id IS NOT NULL GROUP BY profession ORDER BY profession
