"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame and returns a writer, to which the caller adds a trigger. The
tables accept arbitrarily late data, so a watermark could never evict state. State that grows with
event volume is therefore stored in partitioned tables, and each micro-batch reads only the
partitions it affects. Batches are idempotent, so a restart neither loses nor duplicates rows.
"""
