"""aerolake: environmental sensor telemetry on Spark.

Raw broker messages are parsed into a Bronze table, validated and labelled
into Silver, and summarised per zone and hour into Gold, with the same
DataFrame functions serving batch queries and Structured Streaming jobs.
Fleet-health operators find resends, stuck sensors, reporting gaps, clock
skew and late or bursty delivery.  Importing the package starts no session.
"""

__version__ = "0.1.0"
