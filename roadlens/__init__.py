"""roadlens: road-camera violation analytics on Apache Spark.

Camera frames, blob detections, operator signal changes, violation events and
the offence registry are all DataFrames. Every job is a declarative Spark plan
(joins, aggregates, windows, Structured Streaming state); per-camera sequential
logic runs on executors over camera-partitioned, frame-sorted data.

Sub-packages:
    sources    -- declared schemas and readers for the tables and streams
    functions  -- Column-expression helpers (plates, paths, times, formats)
    operators  -- DataFrame-in, DataFrame-out operators
    plans      -- end-to-end jobs over a folder of tables, ``(spark, root)``
    streaming  -- Structured Streaming sinks and stateful detectors
"""

__version__ = "0.1.0"
