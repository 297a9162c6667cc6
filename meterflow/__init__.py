"""A PySpark warehouse for half-hourly generation data published as wide monthly CSV files."""

__version__ = "0.1.0"
