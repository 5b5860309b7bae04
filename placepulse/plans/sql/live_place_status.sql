-- Latest report with a known level for each place, with the votes on it.
WITH $inside_reports,
l AS (
  SELECT location_id, report_id, reported_at, reported_congestion AS level,
         row_number() OVER (PARTITION BY location_id ORDER BY reported_at DESC, report_id DESC) AS k
  FROM inside_reports WHERE reported_congestion IN ('LOW', 'MEDIUM', 'HIGH')
),
v AS (SELECT DISTINCT vote_id, report_id, vote_type FROM votes)
SELECT location_id, l.report_id, reported_at, level,
       count(*) FILTER (WHERE vote_type = 'agree') AS agree_votes,
       count(*) FILTER (WHERE vote_type = 'disagree') AS disagree_votes
FROM l LEFT JOIN v ON v.report_id = l.report_id
WHERE k = 1
GROUP BY location_id, l.report_id, reported_at, level
