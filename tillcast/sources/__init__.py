"""Readers for input tables and raw CSV exports, and writers for output tables."""
