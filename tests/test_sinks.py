"""Round trips of the table and report sinks."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from haltline.schemas import FEED, PUBLISHED
from haltline.sinks import export_report, publish_table, read_report
from haltline.sinks.report import NotAReportError
from haltline.sinks.table import MissingColumnsError

# Made-up stop names covering quoting, separators, padding and line breaks.
ODD_NAMES = [None, "", "  padded  ", 'say "hi"', "a,b;c", "line\nbreak", "crlf\r\nend", "Zürich 東京", "\\N", "\\\\N", "\\N-like"]


def feed_rows(spark, names):
    rows = [
        (i, n, "trainstation", 1.5 + i, -2.25, "alpha", i, 2 * i, float(i) / 10, 2, i % 3, i % 2 == 0, "t_all")
        for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, FEED)


def test_report_round_trip_keeps_every_value(spark):
    path = tempfile.mkdtemp(prefix="haltline-report-") + "/report"
    df = feed_rows(spark, ODD_NAMES)
    export_report(df.orderBy("stop_id"), path)
    back = read_report(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
    export_report(df.filter("stop_id < 2"), path)
    assert sorted(r.stop_id for r in read_report(spark, path).collect()) == [0, 1]
    # Any reader finds the latest report alone.
    assert spark.read.option("header", True).csv(path).count() == 2


def test_stopped_or_foreign_folders_are_left_alone(spark):
    folder = tempfile.mkdtemp(prefix="haltline-report-")
    path = folder + "/report"
    export_report(feed_rows(spark, ["a"]), path)
    with pytest.raises(Exception, match="made up"):
        export_report(feed_rows(spark, ["b"]).withColumn("stop_name", F.raise_error(F.lit("made up")).cast("string")), path)
    assert [r.stop_name for r in read_report(spark, path).collect()] == ["a"]
    with pytest.raises(NotAReportError):
        export_report(feed_rows(spark, ["b"]), folder)
    assert [r.stop_name for r in read_report(spark, path).collect()] == ["a"]


def test_report_files_have_one_header_line(spark):
    path = tempfile.mkdtemp(prefix="haltline-report-") + "/report"
    export_report(feed_rows(spark, ["a", "b"]).repartition(2), path)
    text = spark.read.text(path)
    headers = text.filter(F.col("value") == ",".join(FEED.fieldNames())).count()
    files = text.select(F.input_file_name()).distinct().count()
    assert headers == files


def test_publish_replaces_and_checks_columns(spark):
    name = f"published_{uuid.uuid4().hex[:8]}"
    first = feed_rows(spark, ["a", "b", "c"]).withColumn("mode", F.lit("train"))
    assert publish_table(first, name, PUBLISHED) == name
    assert spark.table(name).count() == 3
    second = feed_rows(spark, ["z"]).withColumn("mode", F.lit("bus"))
    publish_table(second, name, PUBLISHED)
    got = spark.table(name).collect()
    assert [(r.stop_name, r.mode) for r in got] == [("z", "bus")]
    assert spark.table(name).columns == PUBLISHED.fieldNames()
    with pytest.raises(MissingColumnsError, match="mode"):
        publish_table(feed_rows(spark, ["x"]), name, PUBLISHED)
    assert spark.table(name).count() == 1


def test_publish_replaces_a_table_of_another_layout(spark):
    name = f"published_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "kept")], "stop_id int, note string").write.saveAsTable(name)
    with pytest.raises(MissingColumnsError):
        publish_table(feed_rows(spark, ["x"]), name, PUBLISHED)
    assert spark.table(name).first().note == "kept"
    publish_table(feed_rows(spark, ["a"]).withColumn("mode", F.lit("train")), name, PUBLISHED)
    assert spark.table(name).columns == PUBLISHED.fieldNames()
    assert [r.stop_name for r in spark.table(name).collect()] == ["a"]


def test_publish_puts_back_a_table_that_a_stopped_run_had_renamed(spark):
    name = f"published_{uuid.uuid4().hex[:8]}"
    # What a run leaves that stops between renaming the old table and creating the new one.
    spark.createDataFrame([(1, "kept")], "stop_id int, note string").write.saveAsTable(f"{name}__replaced")
    rows = feed_rows(spark, ["a"]).withColumn("mode", F.lit("train"))
    with pytest.raises(Exception, match="made up"):
        publish_table(rows.withColumn("stop_name", F.raise_error(F.lit("made up")).cast("string")), name, PUBLISHED)
    assert spark.table(name).first().note == "kept"
    publish_table(rows, name, PUBLISHED)
    assert [r.stop_name for r in spark.table(name).collect()] == ["a"]
    assert not spark.catalog.tableExists(f"{name}__replaced")
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}__before_")]
