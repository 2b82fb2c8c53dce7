-- kafka_retry_dedup: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT topic, decode(key) AS key, decode(value) AS value, timestamp AT TIME ZONE 'UTC' AS timestamp,
       arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS "offset"
FROM feed_messages GROUP BY topic, key, value, timestamp
