-- visitor_sessions: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH vl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM visit_lines
), visits AS (
  SELECT line_id, arrival_ts, date_trunc('minute', arrival_ts) AS batch_minute, f[1] AS uid, f[2] AS word,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts
  FROM vl
), valid_visits AS (
  SELECT * FROM visits WHERE ts IS NOT NULL
), distinct_visits AS (
  SELECT DISTINCT uid, word, ts FROM valid_visits
), gaps AS (
  SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY uid ORDER BY ts) + INTERVAL 30 MINUTE, TRUE) AS opens FROM distinct_visits
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY uid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits, count(DISTINCT word) AS words
FROM numbered GROUP BY uid, session
