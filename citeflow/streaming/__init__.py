"""Structured Streaming jobs.

Each function starts a streaming query and returns it. By default the query processes all available data and stops; with
``interval`` it keeps running. A query restarted with the same checkpoint location resumes where it left off.

A revision can replace a record of any age and files can arrive weeks late, so no job uses watermarks or drops late data.
"""
