-- people_dimension_refresh: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH pl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines
), profiles_all AS (
  SELECT line_id, arrival_ts, f[1] AS name, f[2] AS sex,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts1
  FROM pl
), profiles AS (
  SELECT * FROM profiles_all WHERE ts1 IS NOT NULL
), given AS (
  SELECT name, arg_max(sex, (ts1, arrival_ts, line_id)) AS sex, max(ts1) AS updated_at
  FROM profiles WHERE regexp_matches(sex, '[^\s]') GROUP BY name
), known AS (
  SELECT name, max(sex) AS sex FROM people GROUP BY name
)
SELECT name, coalesce(given.sex, known.sex) AS sex, updated_at FROM known FULL JOIN given USING (name)
