"""Sinks: versioned output folders and header-less comma-separated text."""
