-- best_threshold: DuckDB statement of the query's result over the input tables.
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
th AS (SELECT CAST(range AS BIGINT) AS threshold FROM range(1, 11)),
per AS (
  SELECT c.reporter_id, th.threshold, sum(c.a - greatest(0, c.d - th.threshold)) AS s
  FROM counted c CROSS JOIN th GROUP BY c.reporter_id, th.threshold
),
sc AS (
  SELECT u.user_id, u.true_accuracy, th.threshold,
         CAST(greatest(0, least(100, 50 + coalesce(per.s, 0))) AS BIGINT) AS trust_score
  FROM users u CROSS JOIN th
  LEFT JOIN per ON per.reporter_id = u.user_id AND per.threshold = th.threshold
),
res AS (
  SELECT CAST(0 AS BIGINT) AS seed, threshold,
         CASE WHEN count(*) < 2 OR min(trust_score) = max(trust_score)
                   OR min(true_accuracy) = max(true_accuracy) THEN NULL
              ELSE corr(CAST(trust_score AS DOUBLE), true_accuracy) END AS pearson_corr,
         CAST(count(*) AS BIGINT) AS n_users
  FROM sc WHERE true_accuracy IS NOT NULL GROUP BY threshold
),
summ AS (SELECT CAST(threshold AS INTEGER) AS threshold, avg(pearson_corr) AS mean_corr,
                stddev_samp(pearson_corr) AS std_corr
         FROM res GROUP BY threshold),
b AS (SELECT * FROM summ WHERE mean_corr IS NOT NULL ORDER BY mean_corr DESC, threshold LIMIT 1),
p AS (SELECT max(mean_corr) FILTER (WHERE threshold = 3) AS pc FROM summ WHERE mean_corr IS NOT NULL)
SELECT b.threshold AS best_threshold, b.mean_corr AS best_mean_corr, p.pc AS policy_mean_corr,
       CASE WHEN p.pc <> 0 THEN (b.mean_corr - p.pc) / p.pc * 100 END AS uplift_pct,
       b.mean_corr - b.std_corr AS lower, b.mean_corr + b.std_corr AS upper
FROM p LEFT JOIN b ON true
