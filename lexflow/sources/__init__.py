"""Readers and writers: the event log, landed API responses, JSON lines and JDBC."""
