"""The thirteen accuracy reports: a summary, and six detail reports for each of the two segments."""
