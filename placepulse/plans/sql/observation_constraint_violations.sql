-- observation_constraint_violations: DuckDB statement of the query's result over the input tables.
SELECT 'not_null' AS check_name, 'base_date' AS column_name, CAST(count(*) FILTER (WHERE base_date IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'not_null' AS check_name, 'base_time' AS column_name, CAST(count(*) FILTER (WHERE base_time IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'not_null' AS check_name, 'nx' AS column_name, CAST(count(*) FILTER (WHERE nx IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'not_null' AS check_name, 'ny' AS column_name, CAST(count(*) FILTER (WHERE ny IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'not_null' AS check_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'not_null' AS check_name, 'fetched_at' AS column_name, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS BIGINT) AS violations FROM weather_observations
UNION ALL
SELECT 'max_length', 'base_date', CAST(count(*) FILTER (WHERE length(base_date) > 8) AS BIGINT) FROM weather_observations
UNION ALL
SELECT 'max_length', 'base_time', CAST(count(*) FILTER (WHERE length(base_time) > 4) AS BIGINT) FROM weather_observations
UNION ALL
SELECT 'max_length', 'category', CAST(count(*) FILTER (WHERE length(category) > 10) AS BIGINT) FROM weather_observations
UNION ALL
SELECT 'max_length', 'category_name', CAST(count(*) FILTER (WHERE length(category_name) > 30) AS BIGINT) FROM weather_observations
UNION ALL
SELECT 'max_length', 'obs_value', CAST(count(*) FILTER (WHERE length(obs_value) > 20) AS BIGINT) FROM weather_observations
UNION ALL
SELECT 'unique_key', 'base_date,base_time,nx,ny,category', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM weather_observations GROUP BY base_date, base_time, nx, ny, category)
