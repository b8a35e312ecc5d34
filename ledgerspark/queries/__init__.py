"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a flat DataFrame.

Queries that run a job use a new scratch folder under ``spark.checkpoint.dir``; to keep the output, call the job in
``plans`` or ``streaming`` directly. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which
the tests use as a reference.
"""
