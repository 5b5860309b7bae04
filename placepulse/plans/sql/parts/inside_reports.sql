inside_reports AS (
  SELECT r.*, l.name, l.category
  FROM (SELECT DISTINCT report_id, reporter_id, location_id, hour, reported_congestion, report_geom, reported_at FROM reports) r
  JOIN locations l USING (location_id)
  WHERE sqrt(pow(6335439.32729282e0 / pow(1 - 0.0066943799901413165e0 * pow(sin(radians(l.geom.lat)), 2), 1.5e0)
                 * radians(l.geom.lat - r.report_geom.lat), 2)
           + pow(6378137e0 / sqrt(1 - 0.0066943799901413165e0 * pow(sin(radians(l.geom.lat)), 2))
                 * cos(radians((l.geom.lat + r.report_geom.lat) / 2)) * radians(l.geom.lon - r.report_geom.lon), 2))
        <= l.geofence_radius_m
)
