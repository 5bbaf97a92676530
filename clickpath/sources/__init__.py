"""Readers and writers for the tracking tables and the tables jobs produce."""
