"""The jobs that write, and those that compare or query whole tables, over a folder of tables."""

import tempfile
import uuid
from collections import Counter

import pandas as pd
import pytest

from haltline import jobs
from haltline.schemas import PUBLISHED_COLUMNS

KEY = ["integration", "stop_id", "stop_name", "usageFactor", "keep_flag"]


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def feed(spark, base):
    return jobs.stop_feed(spark, base).toPandas()


def counted(rows):
    """Rows with their number, floats and nulls as text so that missing values compare as equal."""
    return Counter(map(tuple, rows[KEY].astype(str).to_numpy().tolist()))


def test_published_table_holds_the_feed(spark, base, feed):
    table = f"feed_{uuid.uuid4().hex[:8]}"
    for job in (jobs.publish_stop_feed, jobs.scheduled_feed_refresh):
        got = job(spark, base, table=table)
        assert got.columns == PUBLISHED_COLUMNS
        got = got.toPandas()
        assert counted(got) == counted(feed)
        assert set(got["mode"]) == {"train", "bus"}
        assert counted(spark.table(table).toPandas()) == counted(feed)


def test_exported_report_holds_the_feed(spark, base, feed):
    path = tempfile.mkdtemp(prefix="haltline-report-") + "/report"
    for _ in range(2):
        got = jobs.export_stop_feed_report(spark, base, path=path)
        assert counted(got.toPandas()) == counted(feed)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count() == len(feed)


def test_query_over_the_inputs(spark, base):
    positions, countries = (pd.read_parquet(f"{base}/{name}.parquet") for name in ("positions", "countries"))
    live = positions[positions["deleted"].eq(False)].drop_duplicates("id").merge(countries, how="left", left_on="countryId", right_on="id")
    got = {r.continentname: r.places for r in jobs.input_query_result(spark, base).collect()}
    want = live.groupby("continentname").size().to_dict()
    assert {k: v for k, v in got.items() if k is not None} == want
    assert got[None] == live["continentname"].isna().sum()
    total = jobs.input_query_result(spark, base, "SELECT count(*) AS n FROM positions").first().n
    assert total == len(positions)


def test_snapshot_diff_covers_both_sides(spark, base, feed):
    published = pd.read_parquet(f"{base}/published_feed.parquet")
    old, new = (set(zip(t["integration"], t["stop_id"])) for t in (published, feed))
    changes = jobs.feed_snapshot_diff(spark, base).toPandas()
    by_kind = {kind: set(zip(rows["integration"], rows["stop_id"])) for kind, rows in changes.groupby("change")}
    assert by_kind["added"] == new - old and by_kind["removed"] == old - new
    assert by_kind["before"] | by_kind["after"] <= old & new
