-- enriched_ages_by_sex_per_window: what the query returns, stated in DuckDB SQL over the recorded tables.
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
), e AS (SELECT a.ts2, p.sex FROM ages a LEFT JOIN people p ON a.name = p.name)
SELECT make_timestamp((epoch_us(ts2) // 600000000) * 600000000 - 0) AS window_start, make_timestamp((epoch_us(ts2) // 600000000) * 600000000 - 0) + INTERVAL 10 MINUTE AS window_end, sex, count(*) AS lines FROM e GROUP BY 1, 2, 3
