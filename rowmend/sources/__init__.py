"""Readers, writers and table storage. All paths are Hadoop-compatible file system URIs."""
