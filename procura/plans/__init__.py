"""Jobs: each reads the procurement tables from a folder and returns one result.

A job is what a scheduler runs.  It loads the inputs it needs with their
declared schemas and hands them to the operators; the operators do the work.
"""
