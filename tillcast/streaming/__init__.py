"""Structured Streaming jobs that incrementally update output tables as files arrive.

Data can arrive months late and no row may be dropped, so a watermark could never evict operator state. The jobs
therefore use no state store: each micro-batch is aggregated and merged into the output table, once per batch ID.
A job processes all available input and returns; rerun it with the same ``output_dir`` to resume.
"""
