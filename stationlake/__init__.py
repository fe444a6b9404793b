"""A Spark data lake for daily weather-station observations.

Delivered files are landed, validated and published as JSON messages, streamed into a
partitioned Parquet table, compacted, and analysed. See the README for the package layout.
"""

__version__ = "0.1.0"
