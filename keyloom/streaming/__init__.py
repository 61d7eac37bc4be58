"""The jobs as restartable Structured Streaming queries.

Each job reads its logs as file streams with explicit schemas, keeps its state
in the checkpoint, and writes output that is committed together with the
checkpoint (a file sink, or ``foreachBatch`` overwriting one folder per batch
id), so a replayed batch never doubles a record.
"""
