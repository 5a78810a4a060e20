"""Streaming jobs that incrementally update an output table as files arrive.

Each call processes the files added since the previous call with the same `output` and returns the output
table. Schedule it as often as the table needs refreshing. `files_per_batch` limits the size of each micro-batch.

No job sets a watermark: ERP records can arrive weeks late and duplicates can arrive at any time, and no record
may be dropped or double-counted. State is therefore kept on disk, in Spark's state store or in an `EventLog`.
"""
