-- value_increment: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT CAST(val + 1 AS INTEGER) AS value FROM region_values
