"""Readers and writers for CSV exports, Parquet tables, the dataset registry and the project store.

Paths are Hadoop URIs, so local file systems, HDFS and object stores are all supported.
"""
