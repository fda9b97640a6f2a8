"""The flight-delay warehouse: every job is a function of (spark, source_dir).

``source_dir`` holds the source tables as ``<name>.parquet``: ``flights``,
``airlines``, ``airports`` and the text-landed ``landed_flights``,
``landed_airlines`` and ``landed_airports``.
"""
