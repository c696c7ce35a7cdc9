"""Jobs and reports over the lake, each a function of (spark, tables folder)."""
