"""Bring the whole database up to date with both feeds. The entry point is in ``replay``."""
