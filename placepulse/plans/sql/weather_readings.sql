-- weather_readings: DuckDB statement of the query's result over the input tables.
WITH resp AS (SELECT DISTINCT base_date, base_time, nx, ny, fetched_at, payload FROM weather_responses),
cls AS (
  SELECT *,
         CASE WHEN payload IS NULL THEN 'missing'
              WHEN NOT json_valid(payload) THEN 'not_json'
              WHEN json_extract_string(payload, '$.response.header.resultCode') IS NULL THEN 'no_result_code'
              WHEN json_extract_string(payload, '$.response.header.resultCode') <> '00' THEN 'result_code'
              WHEN coalesce(json_type(payload, '$.response.body.items.item'), 'NULL') <> 'ARRAY' THEN 'no_body'
         END AS reason,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
              THEN json_extract_string(payload, '$.response.header.resultCode') END AS result_code
  FROM resp
),
ok AS (SELECT *, CAST(json_extract(payload, '$.response.body.items.item') AS JSON[]) AS items
       FROM cls WHERE reason IS NULL),
it AS (
  SELECT base_date, base_time, nx, ny, fetched_at,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos, unnest(items) AS item
  FROM ok
),
x AS (
  SELECT base_date, base_time, nx, ny, fetched_at, item_pos,
         json_extract_string(item, '$.category') AS category,
         json_extract_string(item, '$.obsrValue') AS obs_value
  FROM it
)
SELECT base_date, base_time, nx, ny, fetched_at, item_pos, category,
       CASE category WHEN 'T1H' THEN '기온(C)' WHEN 'RN1' THEN '1시간강수량(mm)'
         WHEN 'UUU' THEN '동서바람성분(m/s)' WHEN 'VVV' THEN '남북바람성분(m/s)'
         WHEN 'REH' THEN '습도(%)' WHEN 'PTY' THEN '강수형태' WHEN 'VEC' THEN '풍향(deg)'
         WHEN 'WSD' THEN '풍속(m/s)' ELSE category END AS category_name, obs_value
FROM x
