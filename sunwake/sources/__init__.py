"""Readers for raw files and feeds, and writers for output tables and reports."""
