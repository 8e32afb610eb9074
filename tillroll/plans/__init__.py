"""Query plans: functions from input DataFrames to a result DataFrame."""
