"""Named read-only queries that apply ``quarterbook.operators`` to the tables in a data directory."""
