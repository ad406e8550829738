"""Streaming jobs that incrementally update a table as Parquet files arrive in a directory.

Each job stores its checkpoint alongside its table and resumes from it on restart, without losing or
duplicating rows. No job uses a watermark, because late records must count however late they arrive.
State therefore grows with the number of keys and is stored off-heap in RocksDB.
"""
