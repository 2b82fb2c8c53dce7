-- finished_minute_corrections: what the query returns, stated in DuckDB SQL over the recorded tables.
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
), batch_max AS (
  SELECT batch_minute, max(event_time) AS m FROM words GROUP BY batch_minute
), marks AS (
  SELECT batch_minute,
         max(m) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM batch_max
), final_mark AS (
  SELECT max(event_time) - INTERVAL 1 MINUTE AS fw FROM words
), staged AS (
  SELECT w.*, m.watermark, make_timestamp((epoch_us(w.event_time) // 60000000) * 60000000 - 0) + INTERVAL 1 MINUTE AS window_end
  FROM words w JOIN marks m USING (batch_minute)
)
SELECT window_end - INTERVAL 1 MINUTE AS window_start, window_end,
       count(*) FILTER (WHERE watermark IS NULL OR window_end > watermark) AS published_pv, count(*) AS pv, count(DISTINCT word) AS uv
FROM staged GROUP BY window_end HAVING published_pv < count(*)
