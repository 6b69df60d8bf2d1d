"""Structured Streaming versions of the continuous jobs.

File streams feed ``foreachBatch`` functions, and a restart resumes from
the stream checkpoint.  ``foreachBatch`` is at least once, so every write
is replay-safe: the newest-event state and the change-fed customer
dimension are append-only logs partitioned by key range (a batch reads only
the ranges of its own keys and only earlier batches, and appends only rows
that changed), and small derived tables (hourly counts, the largest
surrogate key) are versioned, batch N reading version N and writing
version N + 1.
"""
