"""Predefined queries: functions of ``(spark, data_dir)`` that read a directory of input datasets.

Queries that run a full job use a new warehouse under the shared directory, so they never modify
their input. Each ``*_sql`` module provides the equivalent DuckDB SQL, used as a reference in tests.
"""
