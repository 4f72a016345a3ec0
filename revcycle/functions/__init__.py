"""Column-level helpers: total orders, version keys, money and rate arithmetic."""
