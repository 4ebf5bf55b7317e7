"""Batch jobs that read from input paths and publish results to output paths."""
