-- table_export: DuckDB statement of the query's result over the input tables.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM users
UNION ALL
SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM locations
UNION ALL
SELECT 'reports' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM reports
UNION ALL
SELECT 'votes' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM votes
UNION ALL
SELECT 'weather_observations' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM weather_observations
UNION ALL
SELECT 'threshold_results', CAST(NULL AS BIGINT), 'skipped'
UNION ALL
SELECT 'congestion_hourly_summary', CAST(NULL AS BIGINT), 'skipped'
