-- hourly_measure_means: DuckDB statement of the query's result over the input tables.
SELECT category, CAST(TRY_CAST(base_time AS INTEGER) // 100 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_values, avg(CAST(trim(obs_value) AS DOUBLE)) AS mean_value
FROM weather_observations
WHERE regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND TRY_CAST(base_time AS INTEGER) IS NOT NULL
GROUP BY category, 2
