"""Smart-meter billing on Spark: import tariffs and readings, price them, and report the bills."""

__version__ = "0.1.0"
