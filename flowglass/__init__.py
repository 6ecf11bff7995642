"""Cleaning, profiling and attack detection for labelled network flows, on Spark."""

__version__ = "0.1.0"
