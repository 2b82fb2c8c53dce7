-- age_lines_with_sex_at_the_time: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH al AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM age_lines
), ages AS (
  SELECT line_id, f[1] AS name, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS age, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END AS ts2 FROM al WHERE len(f) >= 3
), pl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines
), profiles AS (
  SELECT line_id, arrival_ts, f[1] AS name, f[2] AS sex, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END AS ts1 FROM pl WHERE len(f) >= 3 AND regexp_matches(f[2], '[^\s]')
), given AS (
  SELECT a.line_id, arg_max(p.sex, (p.ts1, p.arrival_ts, p.line_id)) AS sex, max(p.ts1) AS ts1
  FROM ages a JOIN profiles p ON p.name = a.name AND p.ts1 <= a.ts2 GROUP BY a.line_id
), known AS (
  SELECT name, max(sex) AS sex FROM people GROUP BY name
)
SELECT a.line_id, a.name, a.age, a.ts2, CASE WHEN g.ts1 IS NULL THEN k.sex ELSE g.sex END AS sex, g.ts1
FROM ages a LEFT JOIN given g ON g.line_id = a.line_id LEFT JOIN known k ON k.name = a.name
WHERE a.age IS NOT NULL AND a.ts2 IS NOT NULL
