"""Reading the post tables and saving or re-reading derived tables."""

from spreadlens.sources.tables import (
    read_saved,
    read_table,
    read_tweets,
    register_views,
    save_table,
    table_path,
    table_exists,
)
from spreadlens.sources.workspace import discard, materialize, path_exists, scratch_path, shared_root

__all__ = [
    "read_saved", "read_table", "read_tweets", "register_views", "save_table", "table_path",
    "table_exists", "discard", "materialize", "path_exists", "scratch_path", "shared_root",
]
