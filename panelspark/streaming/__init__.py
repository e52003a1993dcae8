"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Each job processes all available data in its input tables, stops, and returns its stored table. Call it
again with the same ``store_dir``, on a schedule or after a failure, to resume from its checkpoint.

No job sets a watermark, because late reports must never be dropped. Duplicates are resolved by line number rather
than arrival order, so results don't depend on file order or micro-batch boundaries.
"""
