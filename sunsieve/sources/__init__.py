"""Data sources and sinks: tables, input folders, settings and report files."""
