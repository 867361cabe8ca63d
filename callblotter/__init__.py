"""Stream and batch analytics for police calls for service, on PySpark."""

__version__ = "0.1.0"
