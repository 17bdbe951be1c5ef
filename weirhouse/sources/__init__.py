"""Readers for source tables, data lake directories, JSON documents and delimited text."""
