"""General-purpose table operators: functions that take DataFrames and return a DataFrame."""
