-- congestion_extremes: DuckDB statement of the query's result over the input tables.
WITH r AS (
  SELECT DISTINCT report_id, reporter_id, location_id, day_of_week, hour, reported_congestion,
         true_congestion, report_geom
  FROM reports
),
d AS (
  SELECT r.*, l.name, l.category, l.geofence_radius_m,
         CASE WHEN r.report_geom IS NULL OR l.geom IS NULL THEN NULL
              ELSE sqrt(pow((6378137e0 * (1 - 0.0066943799901413165e0) / pow(1 - 0.0066943799901413165e0 * pow(sin((radians(r.report_geom.lat) + radians(l.geom.lat)) / 2), 2), 1.5e0)) * (radians(l.geom.lat) - radians(r.report_geom.lat)), 2)
             + pow((6378137e0 / sqrt(1 - 0.0066943799901413165e0 * pow(sin((radians(r.report_geom.lat) + radians(l.geom.lat)) / 2), 2))) * cos((radians(r.report_geom.lat) + radians(l.geom.lat)) / 2)
                   * ((radians(l.geom.lon) - radians(r.report_geom.lon)) - 2 * pi() * floor(((radians(l.geom.lon) - radians(r.report_geom.lon)) + pi()) / (2 * pi()))), 2))
         END AS distance_m
  FROM r JOIN locations l USING (location_id)
),
t AS (
  SELECT TRY_CAST(base_time AS INTEGER) // 100 AS hour, count(*) AS n_readings,
         avg(CAST(trim(obs_value) AS DOUBLE)) AS avg_temp_c
  FROM weather_observations
  WHERE category = 'T1H'
    AND regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(base_time AS INTEGER) IS NOT NULL
  GROUP BY 1
),
s AS (
  SELECT location_id, any_value(name) AS location_name, any_value(category) AS category,
         CAST(day_of_week AS SMALLINT) AS day_of_week, CAST(hour AS BIGINT) AS hour,
         CAST(count(*) AS BIGINT) AS report_count,
         CASE WHEN count(CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END) > 0 THEN CAST(CAST((200 * sum(CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END) + count(CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END)) // (2 * count(CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END)) AS DECIMAL(18,0)) / 100 AS DECIMAL(3,2)) END AS avg_reported_congestion,
         CASE WHEN count(CASE true_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END) > 0 THEN CAST(CAST((200 * sum(CASE true_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END) + count(CASE true_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END)) // (2 * count(CASE true_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END)) AS DECIMAL(18,0)) / 100 AS DECIMAL(3,2)) END AS avg_true_congestion
  FROM d WHERE coalesce(distance_m <= CAST(geofence_radius_m AS DOUBLE), false)
  GROUP BY location_id, day_of_week, hour
),
summary AS (
  SELECT s.location_id, s.location_name, s.category, s.day_of_week, s.hour, s.report_count,
         s.avg_reported_congestion, s.avg_true_congestion, t.avg_temp_c
  FROM s LEFT JOIN t ON t.hour = s.hour
),
k AS (SELECT * FROM summary WHERE avg_reported_congestion IS NOT NULL),
b AS (SELECT 'busiest' AS kind, * FROM k
      ORDER BY avg_reported_congestion DESC, location_id, day_of_week NULLS LAST, hour LIMIT 1),
q AS (SELECT 'quietest' AS kind, * FROM k
      ORDER BY avg_reported_congestion ASC, location_id, day_of_week NULLS LAST, hour LIMIT 1)
SELECT kind, location_id, location_name, day_of_week, hour, report_count, avg_reported_congestion
FROM (SELECT * FROM b UNION ALL SELECT * FROM q)
