-- hourly_top_words: what the query returns, stated in DuckDB SQL over the recorded tables.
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
), counts AS (
  SELECT date_trunc('hour', event_time) AS hour_start, word, count(*) AS n FROM words GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, encode(word)) AS INTEGER) AS rank FROM counts
)
SELECT r.hour_start, r.rank, r.word, r.n AS count, r.n - coalesce(b.n, 0) AS change
FROM ranked r LEFT JOIN counts b ON b.word = r.word AND b.hour_start = r.hour_start - INTERVAL 1 HOUR
WHERE r.rank <= 10
