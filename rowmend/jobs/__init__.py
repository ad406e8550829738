"""Idempotent batch jobs that read tables from URIs and write their outputs."""
