"""Incremental jobs over change streams."""
