"""Jobs over the session exports: each takes (spark, tables_dir) and returns a DataFrame."""
