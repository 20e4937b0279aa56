"""The warehouse jobs: bronze landing loads, silver cleansing, the gold star schema, quality checks,
reports, maintenance and the end-to-end refresh.  Each job takes ``(spark, source_dir)``."""
