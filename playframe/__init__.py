"""Build basketball game, player and play-by-play tables from archived JSON feeds with Apache Spark."""

__version__ = "0.1.0"
