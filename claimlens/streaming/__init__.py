"""Incremental jobs over prescription rows arriving as files."""
