"""Incremental jobs. Each scheduled invocation processes the data that arrived since the last one, then exits.

Crawls can arrive days or months late and late rows must not be dropped, so a watermark could never evict
anything from a state store. These jobs keep their state in partitioned tables instead. A micro-batch writes
only its own rows or the partitions it affects, hot keys are aggregated before any shuffle, and all writes
are idempotent in case Spark replays a batch after a failure.
"""
