"""Semantic rules of the extract, routing, usage filter and flags on small made-up rows."""

import re
import math

import pytest
from pyspark.sql import functions as F

from factory import east, inputs, position
from haltline.operators import routing
from haltline import schemas
from haltline.functions.allowlist import list_status
from haltline.operators.extract import partner_allowed_providers
from haltline.plans import feed
from haltline.schemas import PARTNER_ALLOWLISTS


def extract_ids(spark, rows, **kw):
    st = feed.stages(inputs(spark, rows, **kw))
    return sorted(r.stop_id for r in st.extract.select("stop_id").distinct().collect())


def test_deleted_and_type_case(spark):
    rows = [position(1, deleted=False), position(2, deleted=True), position(3, deleted=None),
            position(4, ptype="TrainStation"), position(5, ptype="airport"), position(6, ptype=None)]
    st = feed.stages(inputs(spark, rows))
    got = st.extract.collect()
    assert {r.stop_id for r in got} == {1}
    assert {r.positionType for r in got} == {"trainstation"}


def test_terminals_and_providers(spark):
    rows = [position(1, providers=()), position(2, providers=None), position(3, providers=(99,)),
            position(4, providers=(3,)), position(5, providers=("null-element", 1)),
            position(6, providers=(None,))]
    assert extract_ids(spark, rows) == [5]


def test_allowlist_json(spark):
    # Made-up allow-lists covering valid, empty, null, truncated and nested text.
    lists = [("p", '["A","b"]'), ("p", "[]"), ("p", None), ("p", "["), ("p", '["a",{"x":1}]'),
             ("p", "['c']"), ("p", '"d"'), ("p", "null"), ("p", '["\\u00fcber"]'), ("P", '["e"]'),
             ("p", '["f"] trailing')]
    df = spark.createDataFrame(lists, PARTNER_ALLOWLISTS)
    got = sorted(r.provider for r in partner_allowed_providers(df, "p").collect())
    assert got == ["a", "b", "über"]


def test_unknown_country_is_null_then_dropped(spark):
    rows = [position(1, country=42), position(2, country=None), position(3, country=1)]
    st = feed.stages(inputs(spark, rows))
    ext = {r.stop_id: r.country_name for r in st.extract.collect()}
    assert ext == {1: None, 2: None, 3: "alpha"}
    assert {r.stop_id for r in st.kept.collect()} == {3}


def test_fan_out_and_collapse(spark):
    rows = [position(1, providers=(1, 2))]
    st = feed.stages(inputs(spark, rows))
    routed = st.routed.collect()
    assert sorted((r.integration, r.provider_name) for r in routed) == [
        ("t_all", "carrier_1"), ("t_all", "carrier_2"), ("t_alpha", "carrier_1"), ("t_alpha", "carrier_2")]
    assert sorted(r.ordinal for r in st.candidates.collect()) == [0, 1]


def test_same_id_two_records_stay_apart(spark):
    rows = [position(1, name="A"), position(1, name="B", lon=east(500))]
    st = feed.stages(inputs(spark, rows))
    assert st.candidates.filter(F.col("integration") == "t_alpha").count() == 2


def test_swiss_train_uses_bookings_and_bus_uses_usage(spark):
    rows = [position(1, country=2, booking=1, usage=0.0), position(2, country=2, booking=0, usage=5.0, lon=east(500)),
            position(3, country=2, booking=1, usage=0.0, ptype="busStation", lon=east(1000)),
            position(4, country=2, booking=0, usage=5.0, ptype="busStation", lon=east(1500))]
    kept = feed.stages(inputs(spark, rows)).kept.collect()
    assert sorted((r.integration, r.stop_id) for r in kept) == [("b_all", 4), ("t_all", 1)]


def test_exempt_integration_keeps_unused_stops(spark):
    rows = [position(1, country=3, usage=0.0), position(2, country=3, usage_null=True, lon=east(500))]
    kept = feed.stages(inputs(spark, rows)).kept
    assert sorted(r.stop_id for r in kept.filter(F.col("integration") == "t_exempt").collect()) == [1, 2]
    assert kept.filter(F.col("integration") == "t_all").count() == 0


def test_nan_usage_fails_filter_and_never_wins(spark):
    rows = [position(1, country=3, usage=float("nan")), position(2, country=3, usage=1.0, lon=east(10)),
            position(3, country=1, usage=float("nan"), lon=east(5000))]
    st = feed.stages(inputs(spark, rows))
    assert {r.stop_id for r in st.kept.filter(F.col("integration") == "t_all").collect()} == {2}
    rules = [(0, "train", "t_exempt", ["japan"], True)]
    out = feed.stop_feed(inputs(spark, rows, rules=rules)).collect()
    flags = {r.stop_id: r.keep_flag for r in out}
    assert flags == {1: False, 2: True}
    assert len({r.cluster_id for r in out}) == 1


def test_usage_ties_and_lone_rows(spark):
    rules = [(0, "train", "t_exempt", ["japan"], True)]
    tied = [position(1, country=3, usage=5.0), position(2, country=3, usage=5.0, lon=east(10)),
            position(3, country=3, usage=1.0, lon=east(20))]
    out = feed.stop_feed(inputs(spark, tied, rules=rules)).collect()
    assert sorted((r.stop_id, r.keep_flag) for r in out) == [(1, True), (2, True), (3, False)]
    lone = [position(1, country=3, usage_null=True)]
    out = feed.stop_feed(inputs(spark, lone, rules=rules)).collect()
    assert [(r.cluster_id, r.keep_flag) for r in out] == [(0, True)]
    two = [position(1, country=3, usage_null=True), position(2, country=3, usage_null=True, lon=east(5000))]
    out = feed.stop_feed(inputs(spark, two, rules=rules)).collect()
    assert sorted(r.cluster_id for r in out) == [0, 1]
    assert not any(r.keep_flag for r in out)


def test_empty_integration_fails_with_names(spark):
    rows = [position(1, country=1)]
    with pytest.raises(routing.EmptyIntegrationError, match="b_all"):
        feed.stop_feed(inputs(spark, rows)).collect()
    relaxed = feed.stop_feed(inputs(spark, rows), feed.FeedConfig(fail_on_empty=False)).collect()
    assert {r.integration for r in relaxed} == {"t_all", "t_alpha"}


def test_empty_rules_fail(spark):
    from haltline.schemas import INTEGRATION_RULES

    inp = inputs(spark, [position(1)])
    empty = inp.__class__(**{**inp.__dict__, "integration_rules": spark.createDataFrame([], INTEGRATION_RULES)})
    with pytest.raises(routing.EmptyRulesError):
        feed.stop_feed(empty)


def test_bad_coordinates_fail_only_in_groups_of_two(spark):
    from haltline.operators.routing import InvalidCoordinateError

    rules = [(0, "train", "t_exempt", ["japan"], True)]
    two = [position(1, country=3, lat=None), position(2, country=3)]
    with pytest.raises(InvalidCoordinateError):
        feed.stop_feed(inputs(spark, two, rules=rules)).collect()
    one = [position(1, country=3, lat=None)]
    assert [(r.cluster_id, r.keep_flag) for r in feed.stop_feed(inputs(spark, one, rules=rules)).collect()] == [(0, True)]


def test_mode_feed_rejects_unknown_and_keeps_others_unchanged(spark):
    rows = [position(i, lon=east(40 * i), usage=0.1 * i) for i in range(1, 6)]
    rows += [position(10 + i, ptype="busStation", lon=east(40 * i)) for i in range(1, 4)]
    inp = inputs(spark, rows)
    with pytest.raises(KeyError):
        feed.mode_stop_feed(inp, "ferry")
    with pytest.raises(KeyError):
        feed.mode_stop_feed(inp, "train", ["b_all"])
    full = feed.stop_feed(inp, feed.FeedConfig(fail_on_empty=False)).filter(F.col("integration") == "t_alpha")
    alone = feed.mode_stop_feed(inp, "train", ["t_alpha", "t_alpha"])
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, alone.collect()))


def test_feed_schema_and_order(spark):
    from haltline.schemas import FEED

    rows = [position(i, lon=east(300 * i), usage=0.1) for i in range(1, 5)]
    inp = inputs(spark, rows, rules=[(0, "train", "t_alpha", ["alpha"], False),
                                     (1, "train", "t_all", ["alpha"], False)])
    out = feed.stop_feed(inp)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in FEED]
    preview = feed.stop_feed_preview(inp, n=6).collect()
    assert [r.integration for r in preview] == ["t_alpha"] * 4 + ["t_all"] * 2
    assert [r.cluster_id for r in preview[:4]] == [0, 1, 2, 3]
    assert not math.isnan(preview[0].latitude)


def test_text_after_a_json_value_makes_an_allowlist_malformed(spark):
    # Deliberately malformed lists, made up for the test.
    texts = ['["f"] x]', '["a"]["b"]', '["f"] trailing', '["a"], ["b"]', ' ["ok"] ', '["\\u00fc"]', "{}", "1"]
    df = spark.createDataFrame([("partner_a", t) for t in texts], schemas.PARTNER_ALLOWLISTS)
    assert sorted(r.provider for r in partner_allowed_providers(df, "partner_a").collect()) == ["ok", "\u00fc"]
    got = {r.t: r.s for r in df.select(F.col("providers_list").alias("t"), list_status(F.col("providers_list")).alias("s")).collect()}
    assert [got[t] for t in texts] == ["malformed"] * 4 + ["ok", "ok", "not_array", "not_array"]


def test_overlap_tells_nulls_in_different_columns_apart(spark):
    from haltline.plans.reports import integration_overlap

    inp = inputs(spark, [position(1, booking=None, search=7), position(1, booking=7, search=None)])
    got = {(r.integration_a, r.integration_b): (r.shared, r.shared_stops) for r in integration_overlap(inp).collect()}
    assert got == {("t_all", "t_alpha"): (2, 1)}


def test_pair_count_has_a_row_without_any_coordinates(spark):
    from haltline.plans.reports import nearby_pair_estimate

    got = nearby_pair_estimate(inputs(spark, [position(1, lat=None, lon=None)])).collect()
    assert {r.integration: r.pairs_estimate for r in got} == {"t_all": 0, "t_alpha": 0}


def test_feed_diff_names_every_kind_of_change(spark):
    from haltline.plans.reports import feed_diff

    columns = "integration string, stop_id int, cluster_id int, usage double"
    old = spark.createDataFrame([("a", 1, 0, 0.5), ("a", 2, 1, None), ("a", 3, 2, float("nan")), ("b", 1, 0, 0.5)], columns)
    new = spark.createDataFrame([("a", 1, 7, 0.6), ("a", 2, 5, None), ("a", 3, 4, float("nan")), ("a", 4, 0, 0.1)], columns)
    got = {(r.change, r.integration, r.stop_id, r.usage) for r in feed_diff(old, new).collect()}
    assert got == {("before", "a", 1, 0.5), ("after", "a", 1, 0.6), ("added", "a", 4, 0.1), ("removed", "b", 1, 0.5)}


def test_interchanges_hold_each_pair_once_and_are_never_shuffled(spark):
    from haltline.plans.reports import cross_mode_interchanges

    # Stops 1 and 11 have two places each, of which several are close.
    places = [(1, 0, "trainStation"), (1, 40, "trainStation"), (2, 500, "trainStation"), (11, 50, "busStation"),
              (11, 90, "busStation"), (12, 0, "busStation"), (13, 630, "busStation")]
    inp = inputs(spark, [position(i, lon=east(m), ptype=kind) for i, m, kind in places])
    found = cross_mode_interchanges(inp)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in re.split("SortMergeJoin|HashJoin", plan)[0]
    assert sorted((r[0], r[1], round(r[2], 1)) for r in found.collect()) == [(1, 11, 10.0), (1, 12, 0.0)]


@pytest.mark.parametrize("few", [50_000, 0])
def test_interchanges_look_at_all_places_only_for_stops_with_several(spark, monkeypatch, few):
    from haltline.plans import reports

    monkeypatch.setattr(reports, "FEW_PLACES", few)
    # Stops 1 and 11 have two places, stop 3 is a train and a bus station, and stop 4 has no coordinates.
    places = [(1, 0, "trainStation"), (1, 300, "trainStation"), (2, 20, "trainStation"), (11, 30, "busStation"), (11, 310, "busStation"),
              (12, 100, "busStation"), (3, 5000, "trainStation"), (3, 5010, "busStation")]
    inp = inputs(spark, [position(i, lon=east(m), ptype=kind) for i, m, kind in places] + [position(4, lat=None, lon=None)])
    found = reports.cross_mode_interchanges(inp)
    assert sorted((r[0], r[1], round(r[2])) for r in found.collect()) == [(1, 11, 10), (1, 12, 100), (2, 11, 10), (2, 12, 80), (3, 3, 10)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if re.search("SortMergeJoin|HashJoin", line)]
    assert any("ASIN" in line and "transform" not in line for line in joins)


def test_nearby_pairs_tell_rows_apart_only_where_rules_repeat_them(spark, monkeypatch):
    from haltline.plans import reports

    told = []
    find = reports.nearby_row_pairs
    monkeypatch.setattr(reports, "nearby_row_pairs", lambda *args: told.append(args[-1]) or find(*args))
    rows = [position(1), position(1), position(1, name="Other"), position(2, lon=east(50)), position(None, lon=east(90)),
            position(3, lon=east(9000)), position(4, lat=None, lon=None)]
    for rules in ([(0, "train", "t", ["alpha"], False)], [(0, "train", "t", ["alpha"], False), (0, "train", "t", ["alpha"], False)]):
        got = reports.nearby_stop_pairs(inputs(spark, rows, rules=rules)).collect()
        assert sorted(((r.stop_id_a or 0), (r.stop_id_b or 0), round(r.distance_m)) for r in got) == [
            (0, 1, 90), (0, 1, 90), (0, 2, 40), (1, 1, 0), (1, 2, 50), (1, 2, 50)]
    assert told == [False, True]
