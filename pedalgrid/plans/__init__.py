"""End-to-end jobs and one ``(spark, root)`` query function per report."""
