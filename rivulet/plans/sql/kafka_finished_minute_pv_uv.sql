-- kafka_finished_minute_pv_uv: what the query returns, stated in DuckDB SQL over the recorded tables.
-- estimates: uv
WITH polled AS (
  SELECT date_trunc('minute', poll_ts AT TIME ZONE 'UTC') AS batch_minute, "timestamp" AT TIME ZONE 'UTC' AS t, "key",
         date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end
  FROM polled_messages
), batch_max AS (
  SELECT batch_minute, max(t) AS m FROM polled GROUP BY batch_minute
), marks AS (
  SELECT batch_minute, max(m) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM batch_max
), staged AS (
  SELECT *, coalesce(window_end <= watermark, FALSE) AS late FROM polled JOIN marks USING (batch_minute)
)
SELECT window_end - INTERVAL 1 MINUTE AS window_start, window_end, count(*) AS pv, count(DISTINCT "key") AS uv
FROM staged WHERE NOT late AND window_end <= (SELECT max(t) - INTERVAL 1 MINUTE FROM polled) GROUP BY window_end
