-- weather_rejects: DuckDB statement of the query's result over the input tables.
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
)
SELECT base_date, base_time, nx, ny, fetched_at, reason, result_code FROM cls WHERE reason IS NOT NULL
