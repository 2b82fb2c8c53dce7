-- next_word_of_visitors: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH vl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM visit_lines
), visits AS (
  SELECT DISTINCT f[1] AS uid, f[2] AS word, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END AS ts FROM vl WHERE len(f) >= 3
), steps AS (
  SELECT uid, word, lead(word) OVER (PARTITION BY uid ORDER BY ts, encode(word)) AS next_word FROM visits WHERE ts IS NOT NULL
), pairs AS (
  SELECT word, next_word, count(*) AS steps, count(DISTINCT uid) AS visitors FROM steps WHERE next_word IS NOT NULL GROUP BY word, next_word
)
SELECT *, steps / sum(steps) OVER (PARTITION BY word) AS share FROM pairs
