"""Structured Streaming jobs.

Each job reads a file stream, processes every micro-batch with the batch
operators inside ``foreachBatch``, and commits the batch's result as a folder
``<table>/batch_id=<n>/attempt=<id>`` written by one Spark job (so it appears
whole or not at all). Progress is checkpointed; after a restart Spark replays an
unfinished batch with the same id and the same input, and readers take exactly
one committed attempt per batch id, so every input row counts once.
"""
