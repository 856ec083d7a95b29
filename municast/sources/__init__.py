"""Readers of the history, landed payloads, snapshots and feeds."""
