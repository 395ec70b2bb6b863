"""Plans: named queries and jobs over a folder of input tables.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame.
"""
