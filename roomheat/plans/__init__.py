"""Runnable jobs: each takes a session and the folder of raw tables.

A job reads the raw tables it needs, composes operators, and returns the
result as a DataFrame. Jobs that store a table write it below the shared
work folder (see ``roomheat.sources.workspace``) and return what they stored.
"""
