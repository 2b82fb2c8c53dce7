-- word_count_complete: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH text AS (SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, value FROM text_lines), s AS (SELECT string_split(value, ' ') AS arr FROM text)
SELECT arr[i] AS word, count(*) AS cnt FROM s, range(1, len(arr) + 1) r(i) GROUP BY 1
