-- feed_outages_by_hour: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH received AS (
  SELECT feed, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts FROM (
    SELECT 'text' AS feed, arrival_ts FROM text_lines UNION ALL SELECT 'word', arrival_ts FROM word_lines
    UNION ALL SELECT 'visit', arrival_ts FROM visit_lines UNION ALL SELECT 'profile', arrival_ts FROM profile_lines
    UNION ALL SELECT 'age', arrival_ts FROM age_lines)
), counts AS (
  SELECT feed, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS lines FROM received GROUP BY ALL
), due AS (
  SELECT feed, CAST(day AS TIMESTAMP) + to_hours(h) AS hour_start, h
  FROM (VALUES ('text'), ('word'), ('visit'), ('profile'), ('age')) feeds(feed),
       (SELECT DISTINCT date_trunc('day', hour_start) AS day FROM counts), range(24) hours(h)
), seen AS (
  SELECT due.feed, due.hour_start, h, coalesce(lines, 0) AS lines FROM due LEFT JOIN counts USING (feed, hour_start)
)
SELECT s.feed, s.hour_start, s.lines, median(o.lines) AS usual_lines
FROM seen s LEFT JOIN seen o ON o.feed = s.feed AND o.h = s.h AND o.hour_start <> s.hour_start
GROUP BY s.feed, s.hour_start, s.lines
