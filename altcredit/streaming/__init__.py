"""Structured Streaming jobs: message routing and rescoring on new lesson activity.

Both jobs take a streaming DataFrame (any source: a landing folder of
files, a message bus) and keep their progress in a checkpoint folder, so a
stopped or failed job restarts where it left off.  Outputs are written per
micro-batch into partitions named by the batch, which makes a retried
batch rewrite exactly its own partition.
"""
