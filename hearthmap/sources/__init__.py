"""Readers and writers for input tables, saved responses, drop files, output tables and exports."""
