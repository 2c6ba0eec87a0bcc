"""Whole jobs and their named queries, each a function of (spark, tables_dir)."""
