"""Readers and writers for declared tables, file formats, databases and job folders."""
