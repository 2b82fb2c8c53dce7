-- event_window_pv_uv_sorted: what the query returns, stated in DuckDB SQL over the recorded tables.
-- estimates: the distinct count is exact here; the query estimates it.
WITH wl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM word_lines
), wl_fields AS (
  SELECT line_id, arrival_ts, value, len(f) AS n, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM wl
), wl_checked AS (
  SELECT line_id, arrival_ts, value, n, word, date_trunc('minute', arrival_ts) AS batch_minute,
         CASE WHEN n = 2 THEN CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%d %H:%M:%S.%n')) END END AS event_time
  FROM wl_fields
), words AS (
  SELECT line_id, arrival_ts, batch_minute, event_time, word FROM wl_checked WHERE event_time IS NOT NULL
)
SELECT make_timestamp((epoch_us(event_time) // 120000000) * 120000000 - 0) AS window_start, make_timestamp((epoch_us(event_time) // 120000000) * 120000000 - 0) + INTERVAL 2 MINUTE AS window_end,
       count(*) AS pv, count(DISTINCT word) AS uv
FROM words GROUP BY 1, 2 ORDER BY window_start
