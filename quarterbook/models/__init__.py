"""Statistical models fitted to the ledger with distributed aggregations."""
