"""Explanations of the feed, lasting cluster numbers and partner feeds against plain Python over the same feed."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from brute import haversine_matrix
from haltline import jobs
from haltline.config import FeedConfig
from haltline.operators.matching import best_pairs, lasting_numbers
from haltline.schemas import CANDIDATE_COLUMNS


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def feed(spark, base):
    return jobs.stop_feed(spark, base).toPandas()


def rows(pdf, columns):
    """Rows as a multiset; nulls and NaN are equal to themselves."""
    return Counter(map(str, pdf[columns].astype(object).where(pdf[columns].notna(), None).itertuples(index=False, name=None)))


def test_redirects(spark, base, feed):
    want = {}
    for (integration, _), part in feed.groupby(["integration", "cluster_id"]):
        distance = haversine_matrix(part.latitude.to_numpy(), part.longitude.to_numpy())
        for i, stop in enumerate(part.stop_id):
            targets = [(distance[i, j], t) for j, (t, kept) in enumerate(zip(part.stop_id, part.keep_flag)) if kept]
            want.setdefault((integration, stop), []).extend(targets)
    kept = set(feed[feed.keep_flag][["integration", "stop_id"]].itertuples(index=False, name=None))
    got = {(r.integration, r.stop_id): r for r in jobs.duplicate_stop_redirects(spark, base).collect()}
    assert set(got) == set(want) - kept and got
    for key, r in got.items():
        if want[key]:
            assert (r.distance_m, r.target_stop_id) == (pytest.approx(min(want[key])[0], abs=1e-6), min(want[key])[1])
        else:
            assert r.target_stop_id is None and r.distance_m is None


def test_merge_trace(spark, base, feed):
    got = jobs.cluster_merge_trace(spark, base).toPandas()
    merges, apart = got[got.outcome == "merged"], got[got.outcome == "apart"]
    want_merges, want_apart = [], []
    for integration, part in feed.groupby("integration"):
        if len(part) == 1:
            continue
        d = haversine_matrix(part.latitude.to_numpy(), part.longitude.to_numpy())
        members = {k: np.flatnonzero(part.cluster_id == k) for k in part.cluster_id.unique()}
        name = {k: int(part.stop_id.iloc[i].min()) for k, i in members.items()}
        for k, i in members.items():
            own = [[j] for j in i]
            step = 0
            while len(own) > 1:
                step += 1
                far, a, b = min((d[np.ix_(x, y)].max(), p, q) for p, x in enumerate(own) for q, y in enumerate(own) if p < q)
                own[a] = own[a] + own.pop(b)
                want_merges.append((integration, name[k], len(i), step, round(far, 4)))
            for other, j in members.items():
                if other != k and d[np.ix_(i, j)].min() < 120:
                    want_apart.append((integration, name[k], len(i), name[other], round(d[np.ix_(i, j)].max(), 4)))
    as_rows = lambda pdf, columns: Counter(tuple(r[:-1]) + (round(r[-1], 4),) for r in pdf[columns].itertuples(index=False, name=None))
    assert as_rows(merges, ["integration", "min_stop_id", "size", "step", "distance_m"]) == Counter(want_merges)
    assert as_rows(apart, ["integration", "min_stop_id", "size", "other_min_stop_id", "distance_m"]) == Counter(want_apart)
    assert want_apart and (apart.distance_m >= 120).all()


def test_preview_holds_the_first_rows(spark, base, feed):
    order = {r.integration: r.ordinal for r in jobs.load_inputs(spark, base).integration_rules.collect()}
    first = feed.assign(_o=feed.integration.map(order)).sort_values(["_o", "cluster_id", "stop_id"]).head(10)
    got = jobs.stop_feed_preview(spark, base).toPandas()
    keys = ["integration", "cluster_id", "stop_id", "keep_flag"]
    assert got[keys].to_numpy().tolist() == first[keys].to_numpy().tolist()


def test_partner_feeds(spark, base, feed):
    got = jobs.partner_feed_matrix(spark, base).toPandas()
    assert rows(got[got.partner_id == "partner_a"], list(feed.columns)) == rows(feed, list(feed.columns))
    other = jobs.stop_feed(spark, base, FeedConfig(partner="partner_b", fail_on_empty=False)).toPandas()
    assert rows(got[got.partner_id == "partner_b"], list(feed.columns)) == rows(other, list(feed.columns))
    inputs = jobs.load_inputs(spark, base)
    partners = {r.partner_id for r in inputs.partner_allowlists.collect()} - {None}
    pairs = {(p, r.integration) for p in partners for r in inputs.integration_rules.collect()}
    empty = {tuple(r) for r in spark.table("empty_partner_channels").collect()}
    assert empty == pairs - set(got[["partner_id", "integration"]].itertuples(index=False, name=None))


def test_verdicts_shuffle_a_record_once(spark, base, capsys):
    jobs.stop_routing_verdicts(spark, base).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    # Records are dealt before they are repeated for each integration.
    assert any("stop_id" in d for d in dealt) and not any("stop_id" in d and "integration" in d for d in dealt)


def greedy(pairs):
    """(left, right, order...) rows taken in order, each end once."""
    taken = []
    for p in sorted(pairs, key=lambda p: (*p[2:], p[0], p[1])):
        if all(p[0] != t[0] and p[1] != t[1] for t in taken):
            taken.append(p)
    return set(taken)


def test_best_pairs_equal_the_greedy_order(spark):
    rng = np.random.default_rng(3)
    pairs = {(int(a), int(b)): int(k) for a, b, k in zip(rng.integers(0, 15, 80), rng.integers(0, 15, 80), rng.integers(0, 4, 80))}
    pairs = [(a, b, k) for (a, b), k in pairs.items()]
    df = spark.createDataFrame([("g", *p) for p in pairs] + [("h", 1, 1, 0)], "g string, l int, r int, k int")
    got = best_pairs(df, ["g"], "l", "r", ["k"]).collect()
    assert {tuple(r)[1:] for r in got if r.g == "g"} == greedy(pairs) and sum(r.g == "h" for r in got) == 1
    assert best_pairs(df.limit(0), ["g"], "l", "r", ["k"]).isEmpty()


def test_stable_clusters(spark, base, feed):
    published = spark.read.parquet(f"{base}/published_feed.parquet").toPandas()
    got = jobs.stable_cluster_feed(spark, base).toPandas()
    assert rows(got, [*CANDIDATE_COLUMNS, "integration", "keep_flag"]) == rows(feed, [*CANDIDATE_COLUMNS, "integration", "keep_flag"])
    for integration, part in got.groupby("integration"):
        old = published[(published.integration == integration) & published.cluster_id.notna()]
        new_ids = {k: set(p.stop_id) for k, p in feed[feed.integration == integration].groupby("cluster_id")}
        old_ids = {k: set(p.stop_id) for k, p in old.groupby("cluster_id")}
        pairs = [(int(o), n, -len(x & y), int(o), min(y)) for o, x in old_ids.items() for n, y in new_ids.items() if x & y]
        want = Counter((frozenset(new_ids[p[1]]), p[0]) for p in greedy(pairs))
        found = Counter((frozenset(p.stop_id), int(p.previous_cluster_id.iloc[0])) for _, p in part.groupby("cluster_id")
                        if pd.notna(p.previous_cluster_id.iloc[0]))
        assert found == want
        others = set(part[part.previous_cluster_id.isna()].cluster_id)
        assert not others & set(old_ids) and part.cluster_id.nunique() == len(new_ids)
        assert (part.dropna().cluster_id == part.dropna().previous_cluster_id).all()


def test_numbers_stay_when_nothing_changed(spark):
    old = spark.createDataFrame([("g", 7, 1), ("g", 7, 2), ("g", 3, 4), ("g", None, 9), ("h", -5, 1)],
                                "integration string, cluster_id long, stop_id long")
    new = spark.createDataFrame([("g", 0, 1), ("g", 0, 2), ("g", 1, 4), ("g", 2, 9), ("h", 0, 1), ("i", 0, 1)], old.schema)
    got = {(r.integration, r.cluster_id): (r.lasting_id, r.previous_cluster_id) for r in lasting_numbers(new, old).collect()}
    assert got == {("g", 0): (7, 7), ("g", 1): (3, 3), ("g", 2): (8, None), ("h", 0): (-5, -5), ("i", 0): (0, None)}


def test_pair_estimate(spark, data_dir):
    from haltline.operators.proximity import estimated_row_pairs, sites

    rng = np.random.default_rng(8)
    # Two crowded places, a loose surrounding and one point with many rows.
    xy = np.concatenate([rng.normal(0, 60, (700, 2)), rng.normal(900, 30, (300, 2)), rng.uniform(-3000, 3000, (2000, 2)), np.zeros((40, 2))])
    lat, lon = np.degrees(xy[:, 0] / 6_371_000), np.degrees(xy[:, 1] / 6_371_000)
    exact = int((np.triu(haversine_matrix(lat, lon) < 120, 1)).sum())
    points = spark.createDataFrame(pd.DataFrame({"g": "a", "latitude": lat, "longitude": lon}))
    found = sites(points, ["g"])
    (whole,), (part,) = (estimated_row_pairs(found, ["g"], 120.0, sample=n).collect() for n in (10 ** 7, 600))
    assert round(whole.pairs) == exact and whole.standard_error == 0
    assert abs(part.pairs - exact) < 0.1 * exact and 0 < part.standard_error < 0.06 * exact
