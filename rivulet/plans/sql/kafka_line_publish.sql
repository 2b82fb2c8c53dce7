-- kafka_line_publish: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT value FROM text_lines
