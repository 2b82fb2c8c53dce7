-- kafka_messages_per_key: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT decode(key) AS key, count(*) AS count FROM feed_messages WHERE topic = 'word-feed' GROUP BY 1
