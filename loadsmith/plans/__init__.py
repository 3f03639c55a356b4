"""Warehouse jobs.  Each job takes a session and the folder holding the input
tables (plus parameters) and returns a DataFrame; side outputs go to the
session's shared work folder."""
