"""Utilities for writing outputs, versioned tables and intermediate results to shared storage."""
