"""Typed table loading, snapshot publishing and bulk loads."""

from roomwise.sources.tables import SchemaMismatch, load_tables, read_table
from roomwise.sources.snapshot import new_run_dir, publish_snapshot, read_snapshot

__all__ = [
    "SchemaMismatch",
    "load_tables",
    "new_run_dir",
    "publish_snapshot",
    "read_snapshot",
    "read_table",
]
