"""End-to-end jobs and reports, each also a function of (spark, tables_folder)."""
