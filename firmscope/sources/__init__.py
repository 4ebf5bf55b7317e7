"""Readers for the registry, raw tables, sector taxonomy and downloaded lists."""
