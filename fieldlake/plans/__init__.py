"""Batch jobs.

Each job is a function that takes a Spark session and a source (a landing folder or a ``Landing``)
and returns a DataFrame. Jobs that write output also take a ``destination`` folder.
"""
