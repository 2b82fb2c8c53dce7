-- nonword_tokens: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH t AS (SELECT topic, partition, "offset", CASE WHEN decode(value) IS NULL THEN NULL WHEN regexp_replace(decode(value), '[^A-Za-z0-9_]+$', '') = '' AND decode(value) <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(decode(value), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS arr FROM feed_messages)
SELECT topic, partition, "offset", CAST(i - 1 AS INTEGER) AS pos, arr[i] AS token FROM t, range(1, len(arr) + 1) r(i)
