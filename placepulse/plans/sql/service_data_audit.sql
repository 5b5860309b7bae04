-- For every rule on service data, the ids checked and those that break it.
WITH f AS (
  SELECT 'users' AS table_name, user_id AS id, unnest([
    {'rule': 'score_range', 'bad': trust_score < 0 OR trust_score > 100}]) AS t FROM users
  UNION ALL
  SELECT 'locations', location_id, unnest([
    {'rule': 'unknown_category', 'bad': category IS NULL OR category NOT IN ('SCHOOL', 'CAFE')},
    {'rule': 'no_fence', 'bad': geom IS NULL OR geofence_radius_m IS NULL}]) FROM locations
  UNION ALL
  SELECT 'reports', report_id, unnest([
    {'rule': 'unknown_reporter', 'bad': reporter_id NOT IN (SELECT user_id FROM users)},
    {'rule': 'unknown_place', 'bad': location_id NOT IN (SELECT location_id FROM locations)},
    {'rule': 'unknown_level', 'bad': reported_congestion IS NULL OR reported_congestion NOT IN ('LOW', 'MEDIUM', 'HIGH')},
    {'rule': 'no_position', 'bad': report_geom IS NULL},
    {'rule': 'wrong_hour', 'bad': hour <> date_part('hour', reported_at)},
    {'rule': 'wrong_weekday', 'bad': day_of_week <> date_part('isodow', reported_at) - 1}]) FROM reports
  UNION ALL
  SELECT 'votes', vote_id, unnest([
    {'rule': 'unknown_report', 'bad': report_id NOT IN (SELECT report_id FROM reports)},
    {'rule': 'unknown_voter', 'bad': voter_id NOT IN (SELECT user_id FROM users)},
    {'rule': 'unknown_type', 'bad': vote_type IS NULL OR vote_type NOT IN ('agree', 'disagree')}]) FROM votes
)
SELECT table_name, t.rule AS rule, count(DISTINCT id) AS checked, count(DISTINCT id) FILTER (t.bad) AS violations
FROM f GROUP BY ALL
