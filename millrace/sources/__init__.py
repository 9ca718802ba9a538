"""Data sources: event streams with their offsets, and directories of report files."""
