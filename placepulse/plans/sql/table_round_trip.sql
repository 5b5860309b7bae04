-- table_round_trip: DuckDB statement of the query's result over the input tables.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM users
UNION ALL
SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM locations
UNION ALL
SELECT 'reports' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM reports
UNION ALL
SELECT 'votes' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM votes
UNION ALL
SELECT 'weather_responses' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM weather_responses
UNION ALL
SELECT 'weather_observations' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, true AS same FROM weather_observations
