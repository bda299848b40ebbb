"""Structured Streaming versions of the stateful jobs.

Each job reads its input folder as a file stream, keeps what it must remember
(seen ids, per-order state, taken emails, id counters) in Spark's state store
or in small per-batch files next to its output, and writes each micro-batch
to a folder named by the batch id, so a batch that is retried after a failure
rewrites the same content and a restart from the checkpoint resumes where the
last committed batch ended.
"""
