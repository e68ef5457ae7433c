"""Complaint jobs and reports, each a function of ``(spark, lake_dir)``."""
