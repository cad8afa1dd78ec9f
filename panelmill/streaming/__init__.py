"""Jobs that keep results current as input rows land over time."""
