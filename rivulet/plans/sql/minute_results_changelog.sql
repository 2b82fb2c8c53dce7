-- minute_results_changelog: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH wl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM word_lines
), words AS (
  SELECT date_trunc('minute', arrival_ts) AS batch_minute, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END AS event_time, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM wl WHERE len(f) = 2
), valid AS (
  SELECT *, date_trunc('minute', event_time) AS window_start FROM words WHERE event_time IS NOT NULL
), marks AS (
  SELECT batch_minute, max(max(event_time)) OVER (ORDER BY batch_minute) - INTERVAL 1 MINUTE AS watermark FROM valid GROUP BY batch_minute
), closed AS (
  SELECT window_start, min(marks.batch_minute) AS closing
  FROM (SELECT DISTINCT window_start FROM valid) JOIN marks ON watermark >= window_start + INTERVAL 1 MINUTE GROUP BY window_start
), known AS (
  SELECT window_start, word, greatest(batch_minute, closing) AS batch_minute FROM valid JOIN closed USING (window_start)
), versions AS (
  SELECT DISTINCT window_start, batch_minute FROM known
)
SELECT v.window_start, row_number() OVER (PARTITION BY v.window_start ORDER BY v.batch_minute) AS version, v.batch_minute,
       count(*) AS pv, count(DISTINCT k.word) AS uv
FROM versions v JOIN known k ON k.window_start = v.window_start AND k.batch_minute <= v.batch_minute
GROUP BY v.window_start, v.batch_minute
