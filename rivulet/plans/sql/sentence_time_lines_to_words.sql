-- sentence_time_lines_to_words: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH text AS (SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, value FROM text_lines), s AS (SELECT line_id, date_trunc('second', arrival_ts) AS ts, CASE WHEN regexp_replace(value, ' +$', '') = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS arr FROM text)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS word, ts AS timestamp FROM s, range(1, len(arr) + 1) r(i)
