"""Writers of the feed: a typed table and a delimited text report."""

from haltline.sinks.report import export_report, read_report
from haltline.sinks.table import publish_table

__all__ = ["export_report", "read_report", "publish_table"]
