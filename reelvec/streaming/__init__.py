"""Structured Streaming forms of the incremental jobs.

Each job reads an input table as a file stream, keeps its running state in
Spark's state store (checkpointed under the job's folder), and writes every
micro-batch into its own ``batch_id=<n>`` folder with overwrite semantics. A
batch replayed after a failure therefore replaces its own earlier output, and
the checkpoint makes a restart resume after the last committed batch: rows are
neither lost nor duplicated. The current result is the latest row per key
across the batch folders.
"""
