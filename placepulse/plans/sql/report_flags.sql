-- report_flags: DuckDB statement of the query's result over the input tables.
WITH r AS (SELECT DISTINCT report_id, reporter_id, hour, reported_congestion, true_congestion FROM reports)
SELECT r.report_id, r.reporter_id, r.hour, r.hour IN (12, 13, 18, 19) AS is_peak,
       r.reported_congestion = r.true_congestion AS is_accurate, u.true_accuracy AS reporter_accuracy
FROM r JOIN users u ON u.user_id = r.reporter_id
