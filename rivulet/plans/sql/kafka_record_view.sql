-- kafka_record_view: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp AT TIME ZONE 'UTC' AS timestamp FROM feed_messages
