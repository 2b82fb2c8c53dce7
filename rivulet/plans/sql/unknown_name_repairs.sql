-- unknown_name_repairs: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH al AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM age_lines
), unknown AS (
  SELECT f[1] AS name, count(*) AS lines FROM al
  WHERE len(f) >= 2 AND CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END IS NOT NULL AND f[1] NOT IN (SELECT name FROM people WHERE name IS NOT NULL)
  GROUP BY f[1]
), near AS (
  -- One edit apart: equal but for one character at some place, or once that character is left out of the longer name.
  SELECT DISTINCT u.name, p.name AS candidate
  FROM unknown u JOIN people p ON abs(length(u.name) - length(p.name)) <= 1, range(greatest(length(u.name), length(p.name))) places(i)
  WHERE left(u.name, i) = left(p.name, i)
    AND substr(u.name, i + CASE WHEN length(u.name) >= length(p.name) THEN 2 ELSE 1 END) = substr(p.name, i + CASE WHEN length(p.name) >= length(u.name) THEN 2 ELSE 1 END)
)
SELECT name, candidate, lines FROM unknown LEFT JOIN near USING (name)
