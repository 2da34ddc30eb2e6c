"""Structured Streaming jobs: incoming files read as they land, with results kept current.

Every job reads a landing folder with `readStream`, keeps its progress and state in a
checkpoint folder, and writes each micro-batch through `foreachBatch` into a folder named
after the batch id. A batch that is replayed after a failure overwrites its own folder, so
a restart neither loses nor repeats rows. Readers take, per key, the row of the latest batch.
A sink can be compacted into one snapshot, after which reads skip the batches it covers.
"""
