"""Cleaning, feature engineering, forecasting and error analysis of airport weather on Spark."""

__version__ = "0.1.0"
