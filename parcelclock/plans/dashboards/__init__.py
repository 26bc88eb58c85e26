"""Dashboard aggregations. Each order is counted once, even if it has multiple rows."""
