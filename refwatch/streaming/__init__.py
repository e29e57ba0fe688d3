"""Structured Streaming versions of the upserting referral jobs.

Pattern: a file stream of a referral table is summarised batch by batch, and
every micro-batch's part is merged through ``foreachBatch`` into an
``UpsertTable`` or one of its kinds.  Replaying a batch after a restart rewrites the same batch
partition, so a stop at any point neither loses nor double-counts rows.
"""
