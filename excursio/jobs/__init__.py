"""Published jobs, one function per query taking (spark, root)."""
