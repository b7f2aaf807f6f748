"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available Parquet files in ``inbox`` and returns its output table. When
restarted with the same ``output``, it resumes from its checkpoint. Without an ``inbox`` it
backfills from the source table, replayed as several micro-batches.

Entries can arrive a year late and must not be dropped, so there are no watermarks and state never
expires. State is kept in Spark's RocksDB state store with changelog checkpointing, so a micro-batch
looks up only the keys it affects. Output tables are never read back during processing. Results do
not depend on batch boundaries or arrival order.
"""

from rollbook.streaming.histories import stream_grade_changes, stream_student_deliveries
from rollbook.streaming.intake import stream_enrollment_intake
from rollbook.streaming.monitors import (
    stream_break_even_monitor,
    stream_daily_grade_postings,
    stream_probation_watch,
)

__all__ = [
    "stream_enrollment_intake",
    "stream_student_deliveries",
    "stream_break_even_monitor",
    "stream_probation_watch",
    "stream_daily_grade_postings",
    "stream_grade_changes",
]
