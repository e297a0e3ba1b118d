"""Live-room popularity analytics on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, writers, work folders), ``plans``
(runnable jobs) and ``streaming`` (the message stream).
"""
