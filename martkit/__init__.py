"""martkit: a Spark-native star-schema warehouse toolkit.

The package turns operational tables into a checked star schema: it cleans and
joins sources into fact and dimension tables, builds aggregate marts, publishes
dated snapshots and runs data-quality checks, all as Spark DataFrame jobs.

Layout
------
functions   column expressions (dates from parts, clock arithmetic, text parsing, geometry)
sources     readers: parquet tables, CSV drops, dated snapshots, JDBC, typed loads
sinks       writers: dated snapshots, partitioned tables, partition-scoped overwrite
operators   generic relational operators (star joins, totals, checks, dedup, sketches,
            sampling, ordered sequences, graph iterations)
plans       the flight-delay warehouse built from those operators, one job per output
streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
