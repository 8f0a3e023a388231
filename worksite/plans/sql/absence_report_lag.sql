-- Distinct reports per month of recorded_at, those backdated, and the largest lag.
WITH r AS (SELECT DISTINCT * FROM absences),
x AS (SELECT date_trunc('month', (recorded_at AT TIME ZONE 'UTC'))::DATE AS month, (recorded_at AT TIME ZONE 'UTC')::DATE AS rd, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s FROM r)
SELECT month, count(*)::BIGINT AS n_reports, count(*) FILTER (WHERE s IS NOT NULL AND s < rd)::BIGINT AS n_backdated,
  max(CASE WHEN s IS NOT NULL AND s < rd THEN rd - s END)::BIGINT AS max_lag_days
FROM x GROUP BY month
