-- age_stream_enrichment: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH al AS (SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM age_lines),
a2 AS (SELECT line_id, f[1] AS name, CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS age FROM al),
ages AS (SELECT * FROM a2 WHERE age IS NOT NULL)
SELECT a.line_id, a.name, a.age, p.sex FROM ages a LEFT JOIN people p ON a.name = p.name
