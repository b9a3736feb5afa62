"""Operators: functions from DataFrames to DataFrames, planned and run by Spark."""
