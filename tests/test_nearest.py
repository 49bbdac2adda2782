"""Nearest other row of a group, with no distance limit."""

import pytest

from factory import east
from haltline.operators import nearest


@pytest.mark.parametrize("few", [10_000, 0])
def test_nearest_rows_come_from_sites_gathered_once(spark, monkeypatch, few):
    monkeypatch.setattr(nearest, "FEW_SITES", few, raising=False)
    plans = []
    search = nearest._cross_pairs

    def watched(probe, home, *args):
        plans.append(home._jdf.queryExecution().executedPlan().toString())
        return search(probe, home, *args)

    monkeypatch.setattr(nearest, "_cross_pairs", watched)
    rows = [("a", 1, 0), ("a", 2, 10), ("a", 3, 20), ("a", 4, 900), ("a", 5, 900), ("a", 5, 900), ("a", 6, 9_000_000),
            # Equal rows, a row without an id at a shared place, a row near it, and a row that is alone.
            ("b", 7, 0), ("b", 7, 0), ("b", None, 500), ("b", 8, 500), ("b", 9, 530), ("c", 10, 0)]
    df = spark.createDataFrame([(g, i, 0.0, east(m)) for g, i, m in rows], "g string, stop_id long, latitude double, longitude double")
    got = [(r.g, r.stop_id or 0, r.nearest_id, None if r.nearest_distance_m is None else round(r.nearest_distance_m))
           for r in nearest.nearest_other(df, ["g"]).collect()]
    assert sorted(got, key=str) == sorted([
        ("a", 1, 2, 10), ("a", 2, 1, 10), ("a", 3, 2, 10), ("a", 4, 5, 0), ("a", 5, 4, 0), ("a", 5, 4, 0), ("a", 6, 4, 8_999_100),
        ("b", 7, 7, 0), ("b", 7, 7, 0), ("b", 0, None, 0), ("b", 8, None, 0), ("b", 9, None, 30), ("c", 10, None, None)], key=str)
    assert len(plans) > 3 and not any("Aggregate" in plan for plan in plans)
