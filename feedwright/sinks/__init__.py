"""Writers for curated tables, ledgers, text and mainframe files.

Every writer writes to a new location and commits atomically. A failed or interrupted job never exposes
partial output to readers, and no writer deletes the output of a previous run.
"""
