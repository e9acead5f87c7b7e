"""Structured Streaming jobs over landed files: aggregate maintenance, first-seen dedupe, file loads, hourly stats.

All of them read a folder of landed files with a declared schema, process
micro-batches with ``foreachBatch`` and keep their progress (which files were
processed) in the query checkpoint, so a restart resumes without loss or
double counting. Each batch upserts by key, which makes a replayed batch
change nothing.
"""
