"""Activity recognition from three-axis accelerometer readings, on Apache Spark."""

__version__ = "0.1.0"
