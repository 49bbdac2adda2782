"""Connected components: the search that starts in regions."""

import numpy as np

from haltline.operators.components import connected_components, cube_components, regional_components, smallest_reached


def test_smallest_reached_follows_long_chains():
    order = np.random.default_rng(4).permutation(5000)
    # Two chains through shuffled nodes, and one node without an edge.
    chains = [order[:3000], order[3000:4999]]
    a, b = (np.concatenate([c[s] for c in chains]) for s in (slice(None, -1), slice(1, None)))
    found = smallest_reached(5000, a, b)
    for chain in [*chains, order[4999:]]:
        assert (found[chain] == chain.min()).all()


def test_regional_components_equal_the_rounds(spark):
    rng = np.random.default_rng(6)
    rows = [(g, int(a), int(b), int(a) // 50) for g in "xy" for a, b in rng.integers(0, 900, (500, 2)) if a != b]
    edges = spark.createDataFrame(rows, "g string, a long, b long, region long").repartition(5)
    columns = ["g", "node", "component"]
    expected = sorted(connected_components(edges, ["g"]).select(columns).collect())
    # With few edges held at once, components span many parts, and their parts are connected in rounds.
    for held in (1_000_000, 60):
        assert sorted(regional_components(edges, ["g"], "region", held_edges=held).select(columns).collect()) == expected


def test_chains_of_cubes_cross_regions(spark):
    # Cubes in a row through several regions, the same for another group, and one cube apart from a row by a gap.
    row = [(g, x, -x, 5) for g in (1, 2) for x in range(-150, 150)] + [(1, 152, -152, 5)]
    points = spark.createDataFrame([(i, *cube) for i, cube in enumerate(row)], "id long, _group long, cx long, cy long, cz long")
    parts = {}
    for r in cube_components(points, len(row)).collect():
        parts.setdefault(r.part, []).append(r.id)
    assert sorted(map(sorted, parts.values())) == [list(range(300)), list(range(300, 600)), [600]]
