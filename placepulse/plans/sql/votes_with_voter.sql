-- votes_with_voter: DuckDB statement of the query's result over the input tables.
SELECT DISTINCT v.vote_id, v.report_id, v.voter_id, v.vote_type, u.true_accuracy AS voter_accuracy
FROM votes v JOIN users u ON u.user_id = v.voter_id
