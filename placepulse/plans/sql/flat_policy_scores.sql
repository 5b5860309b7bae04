-- flat_policy_scores: DuckDB statement of the query's result over the input tables.
WITH v AS (SELECT DISTINCT vote_id, report_id, voter_id, vote_type FROM votes),
rr AS (SELECT DISTINCT report_id, reporter_id, location_id FROM reports),
tally AS (
  SELECT rr.report_id, rr.reporter_id, rr.location_id,
         CAST(count(*) FILTER (WHERE v.vote_type = 'agree') AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE v.vote_type = 'disagree') AS BIGINT) AS d
  FROM v JOIN rr USING (report_id)
  GROUP BY rr.report_id, rr.reporter_id, rr.location_id
),
counted AS (SELECT * FROM tally WHERE a + d > 0),
per AS (SELECT reporter_id, count(*) AS n FROM tally WHERE d >= 3 GROUP BY reporter_id)
SELECT u.user_id, CAST(coalesce(per.n, 0) AS BIGINT) AS flagged_reports,
       CAST(-coalesce(per.n, 0) AS BIGINT) AS flat_score
FROM users u LEFT JOIN per ON per.reporter_id = u.user_id
