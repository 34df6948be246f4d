"""Readers of the input tables and configuration, and writers of the job outputs."""
