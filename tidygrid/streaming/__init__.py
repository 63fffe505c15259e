"""Structured Streaming jobs that keep tables up to date as files land.

Each job has a `start_` function, which takes a streaming DataFrame and returns the running query,
and a `stream_` function, which processes all available input in a folder and returns the result.
Pass a trigger interval as `every` to keep either one running instead.

Spark replays a micro-batch if the job stopped before committing it, so every batch here is
idempotent: appends replace the partition labelled with the batch ID, upserts keep the highest
version of each row, and reports record the last batch they applied.
There are no watermarks, because a correction can arrive years late and must still be applied.
"""
