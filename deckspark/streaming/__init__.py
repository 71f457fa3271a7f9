"""Streaming jobs that incrementally update tables from pages, files, decks and results.

Each job takes a ``source`` and an ``output`` folder. By default it processes all available data
and returns the table; rerun it to pick up new data. Set ``every`` to a trigger interval such as
``30 seconds`` to keep it running. ``files_per_batch`` limits the micro-batch size when catching up.

Late and duplicate data can arrive without limit, so the jobs use no watermarks, which would drop
rows. For the same reason, files are never skipped because of their age. State is stored off-heap,
either in RocksDB or in tables from which each batch reads only the buckets it needs.
"""
