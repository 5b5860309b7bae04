-- hourly_temperature: DuckDB statement of the query's result over the input tables.
WITH t AS (
  SELECT TRY_CAST(base_time AS INTEGER) // 100 AS hour, count(*) AS n_readings,
         avg(CAST(trim(obs_value) AS DOUBLE)) AS avg_temp_c
  FROM weather_observations
  WHERE category = 'T1H'
    AND regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(base_time AS INTEGER) IS NOT NULL
  GROUP BY 1
)
SELECT CAST(hour AS INTEGER) AS hour, CAST(n_readings AS BIGINT) AS n_readings, avg_temp_c FROM t
