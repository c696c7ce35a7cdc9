"""Sources: the landed-object store, parsed CSV bodies and CSV files."""
