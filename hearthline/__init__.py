"""Spark jobs that turn manually maintained blast-furnace reports into clean, keyed, monitored tables."""

__version__ = "0.1.0"
