"""Structured Streaming jobs over the feed and messenger event streams.

* ``sources``  -- the two event tables as one tagged stream, in arrival order.
* ``state``    -- tables that grow by a slice per micro-batch, replay-safe, in a fixed number of folders.
* ``metrics``  -- 15-minute metrics: updated as accepted late rows arrive, or
  emitted once when an event-time watermark passes a bucket.
* ``alerts``   -- each bucket judged on the rows that had arrived shortly after it
  closed; one verdict per ``(metric, ts)``, corrected when messages land late.

Every job keeps its checkpoint and state under one folder on storage that all
executors and driver restarts can reach (the session's ``spark.checkpoint.dir``
unless an output folder is given), so a stop and restart resumes where it left
off.
"""
