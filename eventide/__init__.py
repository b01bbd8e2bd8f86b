"""eventide: event-stream and table analytics as plain PySpark DataFrame jobs.

Sub-packages:
  sources    table loaders, message decoders, log parsers, a tailing file source
  functions  column expressions (times, text, IPv4 numbers)
  operators  reusable DataFrame operators (windows, joins, ranking, detectors, upserts)
  plans      the analytics jobs, one function per job taking (spark, data_dir)
  streaming  Structured Streaming runners, sinks and keyed-state functions
"""

__all__ = ["session"]
