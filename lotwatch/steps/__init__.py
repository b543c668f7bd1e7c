"""Individual load and audit steps that run standalone against a data directory.

They reuse the jobs' code and help identify the step at which a row was modified or dropped.
"""
