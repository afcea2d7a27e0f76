"""coursepulse: course-site click analytics on Apache Spark.

Cleans web access logs (batch or stream) into typed click records, keeps
replay-safe daily click counters per course and per referring host, turns
them into dashboard reports, counts words over text streams, and applies
bulk reads and changes to keyed and wide-column tables.  Everything is
DataFrame, Spark SQL and Structured Streaming work.
"""

__version__ = "0.1.0"
