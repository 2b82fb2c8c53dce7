-- arrival_minute_vocabulary: what the query returns, stated in DuckDB SQL over the recorded tables.
-- estimates: the distinct count is exact here; the query estimates it.
WITH text AS (SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, value FROM text_lines), s AS (SELECT arrival_ts, CASE WHEN regexp_replace(value, ' +$', '') = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS arr FROM text),
w AS (SELECT arrival_ts, arr[i] AS word FROM s, range(1, len(arr) + 1) r(i))
SELECT make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000 - 0) AS window_start, make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000 - 0) + INTERVAL 1 MINUTE AS window_end,
       list_sort(list_distinct(list(word))) AS words_list, count(DISTINCT word) AS word_count
FROM w GROUP BY 1, 2
