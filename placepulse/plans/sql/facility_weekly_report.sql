-- Weekly crowding of each place, with the week before and the busiest hour.
WITH $inside_reports,
x AS (
  SELECT location_id, name, CAST(date_trunc('week', reported_at) AS DATE) AS w, hour,
         CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END AS lv
  FROM inside_reports
),
h AS (
  SELECT location_id, w, hour, row_number() OVER (PARTITION BY location_id, w ORDER BY avg(lv) DESC, hour) AS k
  FROM x WHERE lv IS NOT NULL GROUP BY location_id, w, hour
),
g AS (SELECT location_id, w, name, count(*) AS n, avg(lv) AS a FROM x GROUP BY location_id, w, name)
SELECT g.location_id, g.w AS week_start, g.name AS location_name, g.n AS report_count, g.a AS avg_level,
       p.a AS previous_level, h.hour AS busiest_hour
FROM g
LEFT JOIN g p ON p.location_id = g.location_id AND p.w = g.w - 7
LEFT JOIN h ON h.location_id = g.location_id AND h.w = g.w AND h.k = 1
