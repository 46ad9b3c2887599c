"""DataFrame operators: dedup policies, joins, ordered per-key logic, ids, loads and checks."""
