-- kafka_sliding_word_counts: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH tok AS (
  SELECT timestamp AT TIME ZONE 'UTC' AS ts, CASE WHEN decode(value) IS NULL THEN NULL WHEN regexp_replace(decode(value), '[^A-Za-z0-9_]+$', '') = '' AND decode(value) <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(decode(value), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS arr
  FROM feed_messages WHERE topic = 'word-feed'
), tokens AS (
  SELECT ts, arr[i] AS token FROM tok, range(1, len(arr) + 1) r(i)
), w2 AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000 - 0) AS s, token FROM tokens
  UNION ALL
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000 - 0) - INTERVAL 5 MINUTE, token FROM tokens
)
SELECT s AS window_start, s + INTERVAL 10 MINUTE AS window_end, token, count(*) AS count FROM w2 GROUP BY 1, 2, 3
