-- Mean level by place category and precipitation type, beside the usual level of those places and hours.
WITH $inside_reports,
answers AS (
  SELECT DISTINCT base_date, base_time, fetched_at, payload FROM weather_responses
  WHERE nx = 69 AND ny = 90 AND json_valid(payload)
    AND json_extract_string(payload, '$.response.header.resultCode') = '00'
),
items AS (
  SELECT base_date, base_time, fetched_at, 1 AS fresh,
         unnest(from_json(json_extract(payload, '$.response.body.items.item'), '[{"category":"VARCHAR","obsrValue":"VARCHAR"}]')) AS item,
         unnest(range(CAST(json_array_length(payload, '$.response.body.items.item') AS BIGINT))) AS place
  FROM answers
),
readings AS (
  SELECT base_date, base_time, fetched_at, fresh, place, item.obsrValue AS v FROM items WHERE item.category = 'PTY'
  UNION ALL
  SELECT base_date, base_time, fetched_at, 0, -1, obs_value FROM weather_observations
  WHERE nx = 69 AND ny = 90 AND category = 'PTY'
),
latest AS (
  SELECT base_date, base_time, v FROM readings
  QUALIFY row_number() OVER (PARTITION BY base_date, base_time ORDER BY fetched_at DESC, fresh DESC, place DESC, v DESC) = 1
),
used AS (
  SELECT category, location_id, hour, strftime(reported_at, '%Y%m%d') AS d, strftime(reported_at, '%H00') AS t,
         CASE reported_congestion WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END AS lv
  FROM inside_reports WHERE reported_congestion IN ('LOW', 'MEDIUM', 'HIGH')
),
judged AS (SELECT *, avg(lv) OVER (PARTITION BY location_id, hour) AS u FROM used)
SELECT category, v AS precipitation, count(*) AS report_count, avg(lv) AS avg_level, avg(u) AS usual_level
FROM judged LEFT JOIN latest ON base_date = d AND base_time = t
GROUP BY category, v
