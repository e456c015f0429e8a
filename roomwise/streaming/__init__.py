"""Structured Streaming versions of the admission and update jobs.

Both read their feed with ``readStream`` and apply each micro-batch in
``foreachBatch``. State lives in tables, not in the stream: every micro-batch is
stored under its batch id, only the partitions the batch touches are decided
again (ISO weeks for admission, booking buckets for updates), and a new version
of the result is published. Rewriting a batch id overwrites the same files, so a
retried or resumed batch neither repeats nor loses an effect; the stream's
checkpoint records which batches are done.
"""

from roomwise.streaming.admission_stream import admit_bookings_stream
from roomwise.streaming.updates_stream import booking_updates_stream

__all__ = ["admit_bookings_stream", "booking_updates_stream"]
