"""Complete linkage: the in-task solver, the distributed operator and the feed."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import greedy_complete_linkage, haversine_matrix
from haltline.operators import linkage, proximity
from haltline.operators.linkage import complete_linkage_sites, linkage_levels, merge_tree, outermost
from haltline.operators.proximity import cube_within, nearby_row_pairs, site_pairs, sites, touching

R = 6_371_000.0


def partition_from_labels(labels) -> set:
    groups = {}
    for i, lab in enumerate(labels):
        groups.setdefault(lab, set()).add(i)
    return {frozenset(g) for g in groups.values()}


def links_of(dist, threshold):
    """Pairs under the threshold, nearest first."""
    a, b = np.triu_indices(len(dist), 1)
    order = np.argsort(dist[a, b], kind="stable")
    order = order[dist[a, b][order] < threshold]
    return a[order], b[order]


def merged_partition(dist, threshold):
    return partition_from_labels(merge_tree(len(dist), *links_of(dist, threshold))[0])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 400), st.floats(0, 400)), min_size=1, max_size=40))
def test_merge_tree_equals_greedy(points):
    xy = np.array(points)
    # Random jitter breaks exact ties, under which either merge order is allowed.
    xy = xy + np.random.default_rng(len(points)).uniform(0, 1e-3, xy.shape)
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    assert merged_partition(dist, 120.0) == set(greedy_complete_linkage(dist, 120.0))


def test_merge_tree_holds_every_merge():
    rng = np.random.default_rng(9)
    xy = rng.uniform(0, 500, (80, 2))
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    a, b = links_of(dist, 120.0)
    labels, absorbed = merge_tree(len(dist), a, b)
    assert ((absorbed < 0) == (labels == np.arange(len(dist)))).all()
    # Cutting the tree at any height gives the clusters of that threshold.
    for threshold in (20.0, 50.0, 90.0):
        heights = np.where(absorbed >= 0, dist[a, b][absorbed], np.inf)
        assert (heights >= threshold).sum() == len(greedy_complete_linkage(dist, threshold))


def test_every_cluster_is_under_threshold_and_maximal():
    rng = np.random.default_rng(7)
    xy = rng.uniform(0, 600, (120, 2))
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    part = merged_partition(dist, 120.0)
    for c in part:
        idx = sorted(c)
        assert dist[np.ix_(idx, idx)].max() < 120.0
    clusters = [sorted(c) for c in part]
    for i, a in enumerate(clusters):
        for b in clusters[i + 1:]:
            assert dist[np.ix_(a, b)].max() >= 120.0


def at_metres(x):
    """Longitude on the equator that lies x metres east of longitude 0."""
    return math.degrees(x / R)


def cluster_rows(spark, rows, threshold=120.0):
    df = spark.createDataFrame(rows, "g string, latitude double, longitude double")
    s = sites(df, ["g"])
    out = complete_linkage_sites(s, ["g"], threshold)
    pdf = out.toPandas()
    groups = {}
    for r in pdf.itertuples():
        groups.setdefault((r.g, r.cluster), set()).add((r.latitude, r.longitude))
    return {frozenset(v) for v in groups.values()}


def test_threshold_is_strict(spark):
    for gap, expected in [(119.9, 1), (120.1, 2), (135.0, 2)]:
        rows = [("t", 0.0, 0.0), ("t", 0.0, at_metres(gap))]
        assert len(cluster_rows(spark, rows)) == expected, gap


def test_chain_and_merge_order(spark):
    chain = cluster_rows(spark, [("c", 0.0, at_metres(x)) for x in (0, 70, 150)])
    assert chain == {frozenset({(0.0, at_metres(0)), (0.0, at_metres(70))}),
                     frozenset({(0.0, at_metres(150))})}
    order = cluster_rows(spark, [("m", 0.0, at_metres(x)) for x in (0, 90, 140, 235)])
    assert order == {frozenset({(0.0, at_metres(0))}),
                     frozenset({(0.0, at_metres(90)), (0.0, at_metres(140))}),
                     frozenset({(0.0, at_metres(235))})}


def test_antimeridian_and_pole(spark):
    anti = cluster_rows(spark, [("a", 0.0, 179.9997), ("a", 0.0, -179.9997)])
    assert len(anti) == 1
    pole = cluster_rows(spark, [("p", 89.9996, 0.0), ("p", 89.9996, 180.0)])
    assert len(pole) == 1


def test_groups_are_clustered_apart(spark):
    rows = [("x", 0.0, 0.0), ("y", 0.0, at_metres(10))]
    assert len(cluster_rows(spark, rows)) == 2


def test_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(-0.01, 0.01, 150), rng.uniform(89.998, 90.0, 40),
                          rng.uniform(-0.002, 0.002, 40)])
    lon = np.concatenate([rng.uniform(-0.01, 0.01, 150), rng.uniform(-180, 180, 40),
                          rng.choice([179.9995, -179.9995], 40) + rng.uniform(-4e-4, 4e-4, 40)])
    rows = [("g", float(a), float(b)) for a, b in zip(lat, lon)]
    df = spark.createDataFrame(rows, "g string, latitude double, longitude double")
    got = {(r.a_lat, r.a_lon, r.b_lat, r.b_lon) for r in
           site_pairs(sites(df, ["g"]), ["g"], 120.0).collect()}
    d = haversine_matrix(lat, lon)
    want = set()
    for i in range(len(lat)):
        for j in range(len(lat)):
            if i != j and d[i, j] < 120.0 and (lat[i], lon[i]) < (lat[j], lon[j]):
                want.add((lat[i], lon[i], lat[j], lon[j]))
    assert got == want


def test_pairs_are_sorted_by_one_number_first(spark):
    df = spark.createDataFrame([("g", 0.0, 0.0), ("h", 0.0, 0.0), ("g", 0.0, at_metres(50))], "g string, latitude double, longitude double")
    pairs = site_pairs(df, ["g"], 120.0)
    keys = re.search(r"Join \[(.*?)\]", pairs._jdf.queryExecution().executedPlan().toString())[1]
    assert keys.startswith("_cube") and keys.count(",") == 1
    assert [(r.g, r.a_lon) for r in pairs.collect()] == [("g", 0.0)]


def crowd(spark, n=600, seed=4):
    """Points within 500 m, most of them around one hub."""
    rng = np.random.default_rng(seed)
    lat, lon = np.where(rng.random((2, n)) < 0.7, rng.normal(250, 30, (2, n)), rng.uniform(0, 500, (2, n))) / 111_195.0
    df = spark.createDataFrame([(i, float(y), float(x)) for i, (y, x) in enumerate(zip(lat, lon))],
                               "id long, latitude double, longitude double").withColumn("g", F.lit("a"))
    return df, haversine_matrix(lat, lon)


def above_the_join(df) -> str:
    """The steps of a plan that come after its last join."""
    return re.split("SortMergeJoin|HashJoin", df._jdf.queryExecution().executedPlan().toString())[0]


def test_row_pairs_of_a_crowd_are_never_shuffled(spark, monkeypatch):
    df, dist = crowd(spark)
    monkeypatch.setattr(proximity, "BLOCK_ROWS", 50)  # so that the crowd is dealt to several tasks
    pairs = nearby_row_pairs(df, ["g"], 120.0, ["id"])
    assert "Exchange" not in above_the_join(pairs)
    got = sorted(tuple(sorted((r.id_a, r.id_b))) for r in pairs.collect())
    assert got == sorted(zip(*(side.tolist() for side in np.nonzero(np.triu(dist < 120.0, 1)))))


def test_row_pairs_are_found_anywhere_on_earth(spark):
    rng = np.random.default_rng(7)
    middles = [(90, 0), (-90, 10), (0, 0), (0, 180), (0, -90), (45, 45), (35.2644, 45), (52.1, 13.4), (-33.9, -179.9999)]
    for threshold in (0.5, 120.0, 2_000_000.0, 19_000_000.0):
        spread = math.degrees(threshold / R)
        points = [(max(-90.0, min(90.0, y + dy)), (x + dx + 180) % 360 - 180)
                  for y, x in middles for dy, dx in rng.uniform(-spread, spread, (20, 2)) * (1, 1 / max(math.cos(math.radians(y)), 0.01))]
        dist = haversine_matrix(*np.array(points).T)
        df = spark.createDataFrame([("a", i, float(y), float(x)) for i, (y, x) in enumerate(points)],
                                   "g string, id long, latitude double, longitude double")
        got = sorted(tuple(sorted((r.id_a, r.id_b))) for r in nearby_row_pairs(df, ["g"], threshold, ["id"]).collect())
        assert got == sorted(zip(*(side.tolist() for side in np.nonzero(np.triu(dist < threshold, 1))))), threshold


def test_touching_labels_equal_brute_force(spark):
    df, dist = crowd(spark)
    for label, threshold in ((F.col("id") % 40, 3.0), (F.floor(F.col("latitude") * 1500), 60.0), (cube_within(40.0), 40.0)):
        labelled = df.withColumn("label", label)
        of = [r.label for r in labelled.orderBy("id").collect()]
        near = {tuple(sorted((of[i], of[j]))) for i, j in zip(*np.nonzero(dist < threshold)) if of[i] != of[j]}
        found = touching(labelled, ["g"], "label", threshold).collect()
        assert len(found) == len(near) and {(r.a, r.b) for r in found} == near


def test_large_components_use_merge_rounds(spark):
    rng = np.random.default_rng(11)
    xs = rng.uniform(0, 900, 60)
    rows = [("big", 0.0, at_metres(float(x))) for x in xs]
    df = spark.createDataFrame(rows, "g string, latitude double, longitude double")
    s = sites(df, ["g"])
    small_cap = complete_linkage_sites(s, ["g"], 120.0, task_links=5).toPandas()
    normal = complete_linkage_sites(s, ["g"], 120.0).toPandas()

    def part(pdf):
        groups = {}
        for r in pdf.itertuples():
            groups.setdefault(r.cluster, set()).add(r.longitude)
        return {frozenset(v) for v in groups.values()}

    lon = np.array([at_metres(float(x)) for x in xs])
    dist = haversine_matrix(np.zeros(len(lon)), lon)
    want = {frozenset(lon[i] for i in c) for c in greedy_complete_linkage(dist, 120.0)}
    assert part(small_cap) == want
    assert part(normal) == want


def test_farthest_point_is_an_outermost_one():
    rng = np.random.default_rng(2)
    for lat0, lon0 in ((0, 0), (52, 180), (89.99, 10), (-33, -70)):
        lat = lat0 + rng.uniform(-5e-4, 5e-4, 300)
        lon = lon0 + rng.uniform(-5e-4, 5e-4, 300) / np.cos(np.radians(lat0))
        corners = outermost(lat[:200], lon[:200])
        dist = haversine_matrix(lat, lon)[200:, :200]
        assert len(corners) < 60 and np.allclose(dist[:, corners].max(axis=1), dist.max(axis=1), rtol=0, atol=1e-7)


def test_rising_radius_steps_equal_brute_force(spark):
    # A crowded hub with a looser surrounding.
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(0, 25, (150, 2)), rng.uniform(-400, 400, (100, 2))])
    lat, lon = np.degrees(x[:, 0] / R), np.degrees(x[:, 1] / R)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(lat, lon)], "g string, latitude double, longitude double")
    dist = haversine_matrix(lat, lon)
    levels = linkage_levels(df, ["g"], [60, 120], crowded=1.5)
    for threshold, labels in levels.items():
        groups = {}
        for r in labels.collect():
            groups.setdefault(r.cluster, set()).add((r.latitude, r.longitude))
        want = {frozenset((lat[i], lon[i]) for i in c) for c in greedy_complete_linkage(dist, threshold)}
        assert set(map(frozenset, groups.values())) == want


def test_crowded_places_write_few_links(spark, monkeypatch):
    rng = np.random.default_rng(21)
    spots = rng.uniform(0, 100, (2000, 2)) / 111_195.0
    df = spark.createDataFrame([("a", float(y), float(x)) for y, x in spots], "g string, latitude double, longitude double")
    links, close_clusters = [], linkage._close_clusters

    def counted(*args):
        found = close_clusters(*args)
        links.append(found.count())
        return found

    monkeypatch.setattr(linkage, "_close_clusters", counted)
    labels = complete_linkage_sites(df, ["g"], 120.0).toPandas()
    assert sum(links) < 8 * len(spots)
    got = partition_from_labels(labels["cluster"])
    dist = haversine_matrix(labels["latitude"].to_numpy(), labels["longitude"].to_numpy())
    assert got == merged_partition(dist, 120.0)


def test_sites_of_a_task_equal_brute_force():
    rng = np.random.default_rng(12)
    for lat0, lon0 in ((0, 0), (52, 179.9999), (-70, 10)):
        x = np.concatenate([rng.normal(0, 25, (150, 2)), rng.uniform(-400, 400, (100, 2))])
        lat, lon = lat0 + np.degrees(x[:, 0] / R), lon0 + np.degrees(x[:, 1] / R) / math.cos(math.radians(lat0))
        dist = haversine_matrix(lat, lon)
        # With one radius, and with smaller ones before it.
        for crowded in (1e9, 1.5):
            levels = linkage.site_clusters(np.arange(len(lat)), lat, lon, [60.0, 120.0], R, crowded)
            for threshold, (labels, merged_m) in levels.items():
                assert partition_from_labels(labels) == set(greedy_complete_linkage(dist, threshold))
                assert (np.isnan(merged_m) == (labels == np.arange(len(lat)))).all() and np.nanmax(merged_m) < threshold


def test_links_of_a_crowd_take_little_memory():
    import tracemalloc

    lat, lon = np.random.default_rng(3).uniform(0, 4000, (2, 30_000)) / 111_195.0
    places = linkage._Places(lat, lon, np.zeros(len(lat), dtype=np.int64), R)
    tracemalloc.start()
    links = places.links(np.arange(len(lat)), 120.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * sum(side.nbytes for side in links)


def test_long_chains_take_few_rounds():
    # Each gap is wider than the one before, so a round merges just one pair of each chain.
    gaps = np.cumsum(np.linspace(61, 119, 500))
    lon = np.degrees(np.concatenate([gaps, gaps]) / R)
    lat = np.repeat([0.0, 1.0], 500)
    labels, _ = linkage.site_clusters(np.arange(1000), lat, lon, [120.0], R)[120.0]
    assert partition_from_labels(labels) == {frozenset({i, i + 1}) for i in range(0, 1000, 2)}


def test_crowded_places_take_few_jobs(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame([("a", float(y), float(x)) for y, x in rng.uniform(0, 200, (2000, 2)) / 111_195.0],
                               "g string, latitude double, longitude double")
    spark.sparkContext.setJobGroup("crowd", "clusters of a crowded place")
    complete_linkage_sites(df, ["g"], 120.0).count()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("crowd")
    spark.sparkContext.setJobGroup("", "")
    assert 0 < len(jobs) < 50


def test_steps_handle_numbers_and_no_group_names(spark, monkeypatch):
    # Both groups have the same places, so their sites have the same ids but for the group.
    places = [(0.0, at_metres(x)) for x in (0, 90, 140, 235, 5000, 5050)]
    df = spark.createDataFrame([(g, *p) for g in ("x", "y") for p in places], "g string, latitude double, longitude double")
    types, close_clusters = set(), linkage._close_clusters

    def watched(*args):
        found = close_clusters(*args)
        types.update(t for _, t in found.dtypes)
        return found

    monkeypatch.setattr(linkage, "_close_clusters", watched)
    labels = linkage_levels(df, ["g"], [60, 120])
    assert types == {"bigint", "double"}
    for threshold, sizes in ((60, [1, 1, 2, 2]), (120, [1, 1, 2, 2])):
        pdf = labels[threshold].toPandas()
        assert set(pdf["sid"]) == set(range(len(places)))
        for _, part in pdf.groupby("g"):
            assert sorted(part.groupby("cluster").size()) == sizes


def test_feed_clusters_match_brute_force(spark, data_dir):
    from haltline.plans import feed
    from haltline.sources import load_inputs

    inputs = load_inputs(spark, str(data_dir / "sf0.001"))
    out = feed.stop_feed(inputs).toPandas()
    for integration, part in out.groupby("integration"):
        part = part.reset_index(drop=True)
        if len(part) == 1:
            assert part.cluster_id.tolist() == [0] and part.keep_flag.tolist() == [True]
            continue
        dist = haversine_matrix(part.latitude.to_numpy(), part.longitude.to_numpy())
        want = set(greedy_complete_linkage(dist, 120.0))
        got = {frozenset(g.index) for _, g in part.groupby("cluster_id")}
        assert got == want, integration
        assert sorted(part.cluster_id.unique()) == list(range(len(want)))
        usage = part.usageFactor.where(~part.usageFactor.isna())
        top = usage.groupby(part.cluster_id).transform("max")
        expected = (usage == top).fillna(False)
        assert (part.keep_flag == expected).all(), integration


def test_same_clusters_whatever_partitioning(spark, data_dir):
    from haltline.plans import feed
    from haltline.sources import load_inputs

    inputs = load_inputs(spark, str(data_dir / "sf0.001"))
    base = feed.stop_feed(inputs).toPandas()
    shuffled_positions = inputs.positions.repartition(7, F.rand(5))
    other = feed.stop_feed(inputs.__class__(**{**inputs.__dict__, "positions": shuffled_positions})).toPandas()

    def membership(pdf):
        # NaN never equals itself, so compare usage as text.
        pdf = pdf.assign(usageFactor=pdf.usageFactor.astype(str))
        key = ["integration", "stop_id", "stop_name", "latitude", "longitude", "usageFactor", "keep_flag"]
        groups = {}
        for r in pdf.itertuples():
            groups.setdefault((r.integration, r.cluster_id), set()).add(tuple(getattr(r, k) for k in key))
        return {frozenset(v) for v in groups.values()}

    assert len(base) == len(other)
    assert membership(base) == membership(other)


def test_site_level_flags_equal_row_level_flags(spark):
    from haltline.operators.clusters import assign_and_flag, assign_clusters, flag_most_used

    rng = np.random.default_rng(5)
    rows = []
    for g in ("a", "b"):
        for i, x in enumerate(rng.uniform(0, 700, 40)):
            usage = [None, float("nan"), 0.0, 0.5, 0.5, 2.0][i % 6]
            rows.append((g, f"{g}{i}", 0.0, at_metres(float(round(x, -1))), usage))
    # Two rows on one site with different usage, and a cluster whose rows have no usable usage.
    rows += [("a", "dup1", 0.0, at_metres(5000.0), 1.0), ("a", "dup2", 0.0, at_metres(5000.0), 3.0),
             ("a", "none1", 0.0, at_metres(9000.0), None), ("a", "none2", 0.0, at_metres(9050.0), None)]
    # A lone group may lack coordinates.
    rows.append(("lone", "l1", None, None, None))
    df = spark.createDataFrame(rows, "integration string, stop_id string, latitude double, "
                                     "longitude double, usageFactor double")
    cols = ["integration", "stop_id", "cluster_id", "keep_flag"]
    for cap in (2500, 4):
        want = flag_most_used(assign_clusters(df, 120.0, task_links=cap)).select(*cols)
        got = assign_and_flag(df, 120.0, task_links=cap).select(*cols)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ties_have_one_outcome_for_every_solver_and_setting(spark):
    # A lattice with 80 m between neighbours: nearly all distances tie.
    rows = [("g", at_metres(80.0 * i), at_metres(80.0 * j)) for i in range(5) for j in range(5)]
    df = spark.createDataFrame(rows, "integration string, latitude double, longitude double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = set()
    for cap, partitions, crowded in ((2500, 8, 1000), (2500, 5, 1000), (3, 8, 1000), (2500, 8, 1)):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        clusters = {}
        for r in complete_linkage_sites(df, ["integration"], 120.0, task_links=cap, crowded=crowded).collect():
            clusters.setdefault(r.cluster, set()).add((r.latitude, r.longitude))
        found.add(frozenset(map(frozenset, clusters.values())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 1
