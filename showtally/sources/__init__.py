"""Readers and writers for warehouse tables, CSV and JSON files, and atomically published output."""
