"""Topics, decoding, count batches and the batch store."""

from quarry.streaming.batches import (
    BatchStore,
    count_batches,
    decode,
    read_batches,
    read_quarantine,
    read_records,
    run_batching,
    run_ingest,
    store_batches,
)
from quarry.streaming.topic import publish, single_file_glob, subscribe, to_messages

__all__ = [
    "BatchStore",
    "count_batches",
    "decode",
    "publish",
    "read_batches",
    "read_quarantine",
    "read_records",
    "run_batching",
    "run_ingest",
    "single_file_glob",
    "store_batches",
    "subscribe",
    "to_messages",
]
