-- latest_observations: DuckDB statement of the query's result over the input tables.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC, base_date, base_time, nx, ny, category) AS INTEGER) AS rank,
         base_date, base_time, nx, ny, category, category_name, obs_value, fetched_at
  FROM weather_observations
) WHERE rank <= 40
