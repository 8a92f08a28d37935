"""Readers and writers for the warehouse, the landing directory and published tables.

Paths may be on any file system that Spark can access. Nothing here deletes or overwrites a file.
"""
