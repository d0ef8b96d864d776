"""Load operators: functions from DataFrames to a warehouse table's next state."""
