"""Reports built on the clustered feed, checked against pandas and brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from brute import greedy_complete_linkage, haversine_matrix
from haltline import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def feed_pdf(spark, base):
    return jobs.stop_feed(spark, base).toPandas()


def usable(s):
    return s.where(~s.isna())


def cluster_stats(feed):
    rows = []
    for (integ, cid), g in feed.groupby(["integration", "cluster_id"]):
        d = haversine_matrix(g.latitude.to_numpy(), g.longitude.to_numpy())
        top = usable(g.usageFactor).max()
        rows.append((integ, int(g.stop_id.min()), len(g), float(d.max()) if len(g) > 1 else 0.0,
                     None if pd.isna(top) else float(top), int(g.keep_flag.sum())))
    return rows


def rounded(rows, digits=3):
    out = []
    for r in rows:
        out.append(tuple(round(v, digits) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_cluster_summary(spark, base, feed_pdf):
    got = [tuple(r) for r in jobs.cluster_summary(spark, base).collect()]
    assert rounded(got) == rounded(cluster_stats(feed_pdf))


def test_cluster_size_distribution_and_largest(spark, base, feed_pdf):
    sizes = feed_pdf.groupby(["integration", "cluster_id"]).size().rename("n").reset_index()
    want = sizes.groupby(["integration", "n"]).agg(clusters=("n", "size"), rows=("n", "sum")).reset_index()
    got = jobs.cluster_size_distribution(spark, base).toPandas()
    assert sorted(map(tuple, got.to_numpy().tolist())) == sorted(map(tuple, want.to_numpy().tolist()))
    largest = jobs.largest_clusters(spark, base).toPandas()
    stats = pd.DataFrame(cluster_stats(feed_pdf), columns=["integration", "min_stop_id", "size", "d", "u", "k"])
    for integ, g in stats.groupby("integration"):
        top = sorted(g["size"], reverse=True)[:5]
        mine = largest[largest.integration == integ].sort_values("rank")
        assert mine["size"].tolist() == top
        assert mine["rank"].tolist() == list(range(1, len(top) + 1))


def test_tie_and_unflagged_clusters(spark, base, feed_pdf):
    stats = cluster_stats(feed_pdf)
    ties = sorted((i, m, s, k) for i, m, s, _, u, k in stats if k >= 2)
    got = sorted((r.integration, r.min_stop_id, r.size, r.flagged) for r in jobs.usage_tie_clusters(spark, base).collect())
    assert got == ties
    none = sorted((i, m, s) for i, m, s, _, u, k in stats if k == 0)
    got = sorted((r.integration, r.min_stop_id, r.size) for r in jobs.unflagged_clusters(spark, base).collect())
    assert got == none


def test_kept_and_country_counts(spark, base, feed_pdf):
    kept = jobs.kept_feed_stops(spark, base).toPandas()
    assert len(kept) == int(feed_pdf.keep_flag.sum())
    got = jobs.country_feed_counts(spark, base).toPandas()
    want = feed_pdf.groupby(["integration", "country_name"], dropna=False).agg(
        feed_rows=("stop_id", "size"), stops=("stop_id", "nunique"), flagged=("keep_flag", "sum")
    ).reset_index()
    key = lambda df: sorted(map(tuple, df.astype(object).to_numpy().tolist()), key=repr)
    assert key(got) == key(want)


def test_integration_feed_counts(spark, base, feed_pdf):
    got = {r.integration: r for r in jobs.integration_feed_counts(spark, base).collect()}
    cands = jobs.integration_candidates(spark, base).groupBy("integration").count().collect()
    kept = jobs.usage_filtered_candidates(spark, base).groupBy("integration").count().collect()
    for r in cands:
        assert got[r.integration].candidates == r["count"]
    for r in kept:
        assert got[r.integration].kept == r["count"]
    for integ, g in feed_pdf.groupby("integration"):
        assert got[integ].clusters == g.cluster_id.nunique()
        assert got[integ].flagged == int(g.keep_flag.sum())


def test_mode_and_combined_feeds(spark, base, feed_pdf):
    def rows(df):
        return sorted(map(repr, df.astype(object).to_numpy().tolist()))

    train = jobs.mode_stop_feed(spark, base).toPandas()
    assert set(train.integration) == {"eu_train", "jp_train", "uk_train_a", "uk_train_b",
                                      "pt_train", "de_train", "us_train"}
    combined = jobs.combine_mode_feeds(spark, base).toPandas()
    assert len(combined) == len(feed_pdf)
    assert list(combined.columns) == list(feed_pdf.columns)
    preview = jobs.stop_feed_preview(spark, base).toPandas()
    assert len(preview) == 10
    assert (preview.integration == "eu_train").all()
    assert preview.cluster_id.is_monotonic_increasing and preview.cluster_id.iloc[0] == 0


def test_threshold_sensitivity_and_stop_clusters(spark, base):
    kept = jobs.usage_filtered_candidates(spark, base).toPandas()
    got = {(r.integration, r.threshold_m): r.clusters for r in jobs.threshold_sensitivity(spark, base).collect()}
    for integ, g in kept.groupby("integration"):
        d = haversine_matrix(g.latitude.to_numpy(), g.longitude.to_numpy())
        for t in (60, 90, 120, 150):
            assert got[(integ, t)] == len(greedy_complete_linkage(d, t)), (integ, t)
    sc = jobs.stop_clusters(spark, base).toPandas()
    sizes = sc.groupby(["integration", "cluster_id"]).size()
    assert (sc.set_index(["integration", "cluster_id"]).cluster_size == sizes.reindex(
        sc.set_index(["integration", "cluster_id"]).index)).all()


def test_proximity_components_equal_union_find(spark, base):
    kept = jobs.usage_filtered_candidates(spark, base).toPandas()
    got = jobs.proximity_components(spark, base).toPandas()
    for integ, g in kept.groupby("integration"):
        g = g.reset_index(drop=True)
        d = haversine_matrix(g.latitude.to_numpy(), g.longitude.to_numpy())
        parent = list(range(len(g)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i, j in zip(*np.nonzero(d < 120.0)):
            parent[find(i)] = find(j)
        want = sorted(pd.Series([find(i) for i in range(len(g))]).value_counts().tolist())
        mine = got[got.integration == integ]
        assert sorted(mine.groupby("component_id").size().tolist()) == want
        assert (mine.groupby("component_id").component_size.first().sort_values().tolist() == want)


def test_approximations_within_bounds(spark, base):
    ext = jobs.stop_provider_extract(spark, base).toPandas()
    exact = ext.groupby("country_name", dropna=False).stop_id.nunique()
    est = {r.country_name: r.stops_estimate for r in jobs.approx_distinct_stops_by_country(spark, base).collect()}
    for country, n in exact.items():
        key = None if pd.isna(country) else country
        tol = 0.05 * n if n >= 1000 else 50
        assert abs(est[key] - n) <= tol
    kept = jobs.usage_filtered_candidates(spark, base).toPandas()
    q = {r.integration: r for r in jobs.approx_usage_quantiles(spark, base).collect()}
    for integ, g in kept.groupby("integration"):
        v = np.sort(g.usageFactor.dropna().to_numpy())
        if len(v) == 0:
            continue
        for p, got in ((0.5, q[integ].p50), (0.9, q[integ].p90), (0.99, q[integ].p99)):
            rank = math.ceil(p * len(v))
            lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
            assert got in v and lo - 0.01 * len(v) - 1 <= rank <= hi + 0.01 * len(v) + 1
    pairs = jobs.nearby_stop_pairs(spark, base).groupBy("integration").count().collect()
    est = {r.integration: r.pairs_estimate for r in jobs.approx_nearby_pair_count(spark, base).collect()}
    for r in pairs:
        assert abs(est[r.integration] - r["count"]) <= max(100, 0.1 * r["count"])
