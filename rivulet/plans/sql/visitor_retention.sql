-- visitor_retention: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH vl AS (
  SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM visit_lines
), visits AS (
  SELECT line_id, arrival_ts, date_trunc('minute', arrival_ts) AS batch_minute, f[1] AS uid, f[2] AS word,
         CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}(\.\d{1,9})?') THEN coalesce(try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%n')) END END AS ts
  FROM vl
), valid_visits AS (
  SELECT * FROM visits WHERE ts IS NOT NULL
), days AS (
  SELECT DISTINCT uid, CAST(ts AS DATE) AS day FROM valid_visits
), first_days AS (
  SELECT uid, min(day) AS cohort_day FROM days GROUP BY uid
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_size FROM first_days GROUP BY cohort_day
)
SELECT cohort_day, day, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM days JOIN first_days USING (uid) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
