-- kafka_minute_vocabulary: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH tok AS (
  SELECT timestamp AT TIME ZONE 'UTC' AS ts, CASE WHEN decode(value) IS NULL THEN NULL WHEN regexp_replace(decode(value), '[^A-Za-z0-9_]+$', '') = '' AND decode(value) <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(decode(value), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS arr
  FROM feed_messages WHERE topic = 'word-feed'
), tokens AS (
  SELECT ts, arr[i] AS token FROM tok, range(1, len(arr) + 1) r(i)
)
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000 - 0) AS window_start, make_timestamp((epoch_us(ts) // 60000000) * 60000000 - 0) + INTERVAL 1 MINUTE AS window_end,
       list_sort(list_distinct(list(token))) AS words_list, count(DISTINCT token) AS word_count
FROM tokens GROUP BY 1, 2
