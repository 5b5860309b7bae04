-- Up to nine users who reported from the same place in the hour before each report.
WITH $inside_reports,
s AS (
  SELECT r.report_id, e.reporter_id AS reviewer_id, max(e.reported_at) AS last_seen_at
  FROM inside_reports r
  JOIN inside_reports e ON e.location_id = r.location_id AND e.reporter_id <> r.reporter_id
   AND e.reported_at < r.reported_at AND e.reported_at >= r.reported_at - INTERVAL 60 MINUTE
  WHERE e.reporter_id IN (SELECT user_id FROM users)
  GROUP BY ALL
)
SELECT report_id, reviewer_id,
       CAST(row_number() OVER (PARTITION BY report_id ORDER BY last_seen_at DESC, reviewer_id) AS INT) AS position, last_seen_at
FROM s QUALIFY position <= 9
