-- latest_message_per_key: what the query returns, stated in DuckDB SQL over the recorded tables.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY timestamp DESC, "offset" DESC, "partition" DESC) AS place
  FROM feed_messages WHERE key IS NOT NULL
)
SELECT topic, decode(key) AS key, decode(value) AS value, timestamp AT TIME ZONE 'UTC' AS timestamp, "partition", "offset"
FROM ranked WHERE place = 1 AND value IS NOT NULL
