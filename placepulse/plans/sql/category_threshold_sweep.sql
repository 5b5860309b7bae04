-- category_threshold_sweep: DuckDB statement of the query's result over the input tables.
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
cats AS (SELECT DISTINCT category FROM locations WHERE category IS NOT NULL),
per AS (
  SELECT l.category, c.reporter_id, th.threshold, sum(c.a - greatest(0, c.d - th.threshold)) AS s
  FROM counted c JOIN locations l ON l.location_id = c.location_id CROSS JOIN th
  WHERE l.category IS NOT NULL
  GROUP BY l.category, c.reporter_id, th.threshold
),
sc AS (
  SELECT cats.category, th.threshold, u.true_accuracy,
         CAST(greatest(0, least(100, 50 + coalesce(per.s, 0))) AS BIGINT) AS x
  FROM users u CROSS JOIN cats CROSS JOIN th
  LEFT JOIN per ON per.reporter_id = u.user_id AND per.category = cats.category
                AND per.threshold = th.threshold
  WHERE u.true_accuracy IS NOT NULL
)
SELECT category, threshold,
       CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(true_accuracy) = max(true_accuracy) THEN NULL
            ELSE corr(CAST(x AS DOUBLE), true_accuracy) END AS pearson_corr,
       CAST(count(*) AS BIGINT) AS n_users
FROM sc GROUP BY category, threshold
