"""cellpulse: mobile-network telemetry analytics on Spark.

Composable DataFrame operators (``operators``), file and table I/O
(``sources``), column expressions (``functions``), Structured Streaming jobs
(``streaming``), Spark ML jobs (``ml``) and end-to-end jobs over a folder of
input tables (``plans``).
"""

__version__ = "0.1.0"
