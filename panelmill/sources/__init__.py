"""Readers, writers and the job workspace."""

from panelmill.sources.tables import read_table, table_path, FEED_NAMES, SHEET_IDS
from panelmill.sources.workspace import workspace_dir, materialize

__all__ = ["read_table", "table_path", "FEED_NAMES", "SHEET_IDS", "workspace_dir", "materialize"]
