"""The feed as a folder of delimited text files with a header.

Options are chosen so that every value round-trips: quotes are escaped by
doubling, a null is written as ``\\N`` while an empty string is written
quoted (``""``), a text that starts with a backslash gets one more, leading and
trailing spaces are kept, and line breaks inside values are read back with
multi-line parsing.

An export is written beside its path and takes the path's place only when it is
complete, so whoever reads the path finds one whole report.  The one before is
kept under another name.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haltline.schemas import FEED

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class NotAReportError(ValueError):
    """Something other than a finished report is at the path of an export."""


def _put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename ``written`` to ``path``, and an earlier report there to a name of its own."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = hadoop.Path(f"{path}__before_{uuid4().hex[:12]}")
    replaced = files.exists(target)
    if replaced and not files.exists(hadoop.Path(target, "_SUCCESS")):
        raise NotAReportError(f"{path} holds no finished report; the new one is at {written}")
    if replaced and not files.rename(target, before):
        raise OSError(f"could not set the earlier report at {path} aside; the new one is at {written}")
    if not files.rename(hadoop.Path(written), target):
        if replaced:
            files.rename(before, target)
        raise OSError(f"could not move the report from {written} to {path}")


def export_report(df: DataFrame, path: str) -> str:
    """Write ``df`` (already ordered as wanted) as the report at ``path``; return ``path``."""
    path = path.rstrip("/")
    escaped = [F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
               if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    written = f"{path}__export_{uuid4().hex[:12]}"
    df.select(*escaped).write.mode("errorifexists").options(**CSV_OPTIONS).csv(written)
    _put_in_place(df.sparkSession, written, path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType = FEED) -> DataFrame:
    """The report at ``path`` with its types."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return rows.select(*(
        F.when(F.col(f.name).startswith("\\"), F.substr(F.col(f.name), F.lit(2))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields))
