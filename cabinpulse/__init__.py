"""Passenger satisfaction modelling on Spark, from raw survey responses to prediction serving."""

__version__ = "0.1.0"
