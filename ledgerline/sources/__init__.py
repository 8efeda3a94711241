"""Readers for the input tables, and the versioned store the jobs write to."""
