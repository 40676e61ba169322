"""Structured Streaming jobs that keep tables up to date between daily runs.

Each job is a class with its own output folder. ``start(stream)`` starts the job or resumes it from its checkpoint.
Batch writes are idempotent, so a replay after a restart neither loses nor double-counts rows. Rows can arrive months
late and must still be counted, so no job sets a watermark; state is stored off-heap in RocksDB.

Keyword arguments to ``start`` are passed to ``DataStreamWriter.trigger``. For jobs that run longer than one day,
use the open-ended window ``HistoryWindow(date.max)``.
"""
