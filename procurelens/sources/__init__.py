"""Readers and writers: table loading, validated snapshots, report tables and CSV extracts."""
