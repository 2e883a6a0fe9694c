"""End-to-end jobs: each takes ``(spark, folder)`` plus parameters, reads the raw
tables of ``folder`` and returns the result DataFrame."""
