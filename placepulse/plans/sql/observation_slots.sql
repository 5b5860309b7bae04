-- observation_slots: DuckDB statement of the query's result over the input tables.
SELECT DISTINCT fetched_at,
       strftime(fetched_at - INTERVAL 40 MINUTE, '%Y%m%d') AS slot_date,
       strftime(fetched_at - INTERVAL 40 MINUTE, '%H') || '00' AS slot_time
FROM weather_responses
