-- approx_visitors_per_hour: what the query returns, stated in DuckDB SQL over the recorded tables.
-- estimates: the distinct count is exact here; the query estimates it.
WITH vl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM visit_lines
), visits AS (
  SELECT line_id, arrival_ts, date_trunc('minute', arrival_ts) AS batch_minute, f[1] AS uid, f[2] AS word,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts
  FROM vl
), valid_visits AS (
  SELECT * FROM visits WHERE ts IS NOT NULL
), batch_max AS (
  SELECT batch_minute, max(ts) AS m FROM valid_visits GROUP BY batch_minute
), marks AS (
  SELECT batch_minute,
         max(m) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM batch_max
), on_time AS (
  SELECT v.* FROM valid_visits v JOIN marks m USING (batch_minute) WHERE m.watermark IS NULL OR v.ts > m.watermark
)
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 - 0) AS window_start, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 - 0) + INTERVAL 1 HOUR AS window_end, count(*) AS pv, count(DISTINCT uid) AS uv
FROM valid_visits GROUP BY 1, 2
