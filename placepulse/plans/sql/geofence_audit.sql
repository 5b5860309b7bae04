-- geofence_audit: DuckDB statement of the query's result over the input tables.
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
)
SELECT name, geofence_radius_m, CAST(count(*) AS BIGINT) AS total_reports,
       CAST(count(*) FILTER (WHERE coalesce(distance_m <= CAST(geofence_radius_m AS DOUBLE), false)) AS BIGINT) AS within_geofence,
       round(avg(distance_m), 1) AS avg_distance_m
FROM d GROUP BY name, geofence_radius_m
