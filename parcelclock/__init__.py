"""Order-fulfilment reporting on Spark, tracking on-time delivery of priority orders."""

__version__ = "0.1.0"
