"""Reading raw feeds and publishing finished tables."""

from tablekit.sources.feeds import read_feed, table_path
from tablekit.sources.store import publish_parquet, is_published, work_root

__all__ = ["read_feed", "table_path", "publish_parquet", "is_published", "work_root"]
