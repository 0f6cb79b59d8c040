"""Queries as functions of ``(spark, folder)``, the batch jobs, and expected-result SQL of the exact queries."""
