-- interval_join_pairs_per_window: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH pl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines
), profiles_all AS (
  SELECT line_id, date_trunc('minute', arrival_ts) AS batch_minute, f[1] AS name, f[2] AS sex,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts1
  FROM pl
), profiles AS (
  SELECT * FROM profiles_all WHERE ts1 IS NOT NULL
), al AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM age_lines
), ages_all AS (
  SELECT line_id, date_trunc('minute', arrival_ts) AS batch_minute, f[1] AS name,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS age,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts2
  FROM al
), ages AS (
  SELECT * FROM ages_all WHERE age IS NOT NULL AND ts2 IS NOT NULL
), per_batch AS (
  SELECT batch_minute, max(pm) AS pm, max(am) AS am FROM (
    SELECT batch_minute, ts1 AS pm, CAST(NULL AS TIMESTAMP) AS am FROM profiles_all
    UNION ALL
    SELECT batch_minute, NULL, CASE WHEN age IS NOT NULL THEN ts2 END FROM ages_all
  ) GROUP BY batch_minute
), running AS (
  SELECT batch_minute,
         max(pm) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_before,
         max(am) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a_before,
         max(pm) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_thru,
         max(am) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_thru
  FROM per_batch
), marks AS (
  SELECT batch_minute,
         CASE WHEN p_before IS NOT NULL AND a_before IS NOT NULL THEN least(p_before, a_before) - INTERVAL 1 MINUTE END AS watermark,
         CASE WHEN p_thru IS NOT NULL AND a_thru IS NOT NULL THEN least(p_thru, a_thru) - INTERVAL 1 MINUTE END AS watermark_after
  FROM running
), p_on AS (
  SELECT p.* FROM profiles p JOIN marks m USING (batch_minute) WHERE m.watermark IS NULL OR p.ts1 > m.watermark
), a_on AS (
  SELECT a.* FROM ages a JOIN marks m USING (batch_minute) WHERE m.watermark IS NULL OR a.ts2 > m.watermark
), pairs AS (
  SELECT p.line_id AS left_line_id, a.line_id AS right_line_id, p.name, p.sex, p.ts1, a.age, a.ts2
  FROM p_on p JOIN a_on a ON p.name = a.name AND a.ts2 >= p.ts1 AND a.ts2 <= p.ts1 + INTERVAL 10 MINUTE
)
SELECT make_timestamp((epoch_us(ts1) // 3600000000) * 3600000000 - 0) AS window_start, make_timestamp((epoch_us(ts1) // 3600000000) * 3600000000 - 0) + INTERVAL 1 HOUR AS window_end, count(*) AS pairs, count(DISTINCT name) AS names
FROM pairs GROUP BY 1, 2
