"""Built-in jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each job module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL, which are not
designed to scale. The tests compare the results of the two implementations.
"""
