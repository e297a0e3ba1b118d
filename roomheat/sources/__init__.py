"""Readers for the project's raw tables and writers for its stored outputs."""
