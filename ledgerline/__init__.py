"""Bookkeeping analytics for a small-business ledger, as PySpark jobs.

``sources`` reads and writes tables, ``functions`` holds column expressions,
``operators`` holds the business rules as DataFrame-in, DataFrame-out
functions, ``plans`` wires them into one job per report, and ``streaming`` runs
the event-driven jobs with Structured Streaming.
"""
