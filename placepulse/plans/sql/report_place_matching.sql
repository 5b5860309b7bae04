-- report_place_matching: DuckDB statement of the query's result over the input tables.
WITH r AS (SELECT DISTINCT report_id, location_id, report_geom AS a FROM reports),
d AS (
  SELECT r.report_id, r.location_id, l.location_id AS place, l.geofence_radius_m AS radius,
         radians(a.lat + l.geom.lat) / 2 AS middle,
         radians(l.geom.lat - a.lat) AS north, radians(l.geom.lon - a.lon) AS east
  FROM r JOIN locations l ON abs(a.lat - l.geom.lat) < 0.01 AND abs(a.lon - l.geom.lon) < 0.02
),
m AS (
  SELECT *, 1 - 0.0066943799901413165e0 * pow(sin(middle), 2) AS w FROM d
),
f AS (
  SELECT report_id, location_id, place, radius,
         sqrt(pow(6335439.32729282e0 / pow(w, 1.5e0) * north, 2) + pow(6378137e0 / sqrt(w) * cos(middle) * east, 2)) AS distance_m
  FROM m
)
SELECT report_id, location_id, bool_or(place = location_id) AS named_inside, count(*) AS fence_count,
       first(place ORDER BY distance_m, place) AS nearest_location_id, min(distance_m) AS distance_m
FROM f WHERE distance_m <= radius GROUP BY report_id, location_id
