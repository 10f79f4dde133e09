"""Readers and writers: delivered CSV text, release tables, manifests and
CSV exports."""
