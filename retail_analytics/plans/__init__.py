"""Runnable queries and jobs: each takes ``(spark, source)`` where ``source``
is a folder of ``<table>.parquet`` files holding the store and its inputs."""
