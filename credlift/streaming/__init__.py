"""Structured Streaming jobs: each reads a folder of Parquet files as a stream.

Every job keeps its progress in a checkpoint folder, so a stop and restart neither
loses nor repeats input.  Re-delivered copies are dropped with watermark-bounded
de-duplication state, so state does not grow with the length of the stream.
"""
