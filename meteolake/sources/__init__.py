"""Readers and writers: input tables, the table store and the HTTP fetcher."""
