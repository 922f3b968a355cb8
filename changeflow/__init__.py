"""changeflow: Spark jobs for wiki change-event streams.

Decode landed change events and raw server-sent-event lines, compute windowed
activity statistics (edit stats, busiest sites, bot ratio, spike alerts),
thin a live feed, and keep the sampled snapshot history that serving layers
read.  Every job is a DataFrame function, so the same code runs on stored
tables and on Structured Streaming sources.
"""

__version__ = "0.1.0"
