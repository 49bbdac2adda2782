"""The daily refresh replaces the table whole and keeps it when a run fails."""

import uuid

import pytest

from factory import east, inputs, position
from haltline.plans import feed
from haltline.schemas import PUBLISHED, PUBLISHED_COLUMNS
from haltline.sinks import publish_table


def build(spark, n):
    rows = [position(i, lon=east(500 * i), usage=0.1 * i, country=3) for i in range(1, n + 1)]
    return inputs(spark, rows, rules=[(0, "train", "t_exempt", ["japan"], True)])


def test_failed_run_keeps_previous_table(spark):
    table = f"feed_{uuid.uuid4().hex[:8]}"
    publish_table(feed.published_rows(build(spark, 3)), table, PUBLISHED)
    assert spark.table(table).count() == 3
    bad = build(spark, 2)
    bad = bad.__class__(**{**bad.__dict__, "positions": bad.positions.limit(0)})
    with pytest.raises(ValueError):
        publish_table(feed.published_rows(bad), table, PUBLISHED)
    assert spark.table(table).count() == 3
    publish_table(feed.published_rows(build(spark, 5)), table, PUBLISHED)
    got = spark.table(table)
    assert got.columns == PUBLISHED_COLUMNS
    assert got.count() == 5
    assert {r.mode for r in got.collect()} == {"train"}
