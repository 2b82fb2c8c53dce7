-- region_union_sum: what the query returns, stated in DuckDB SQL over the recorded tables.
SELECT region, id, CAST(sum(val) AS BIGINT) AS sum_val FROM region_values GROUP BY region, id
