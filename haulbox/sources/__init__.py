"""Scans and sinks: exported tables in, drafts and snapshots out."""
