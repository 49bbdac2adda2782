"""A Merkle manifest of a dataset: one root for all rows, and a proof for every row.

Every row is a leaf.  The leaves of a group, in the order of their ids, form a
tree of ``FANOUT`` nodes to a parent, and the groups' roots form one more on top.

A node is labelled with the interval of leaf places that it covers.  An ancestor's
interval contains that of the node, so ancestors are attached by containment
joins: one for each level, bucketed by the width that the level's nodes have.
The siblings that a proof needs are those parts of the parent's interval that
lie outside the node's own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haltline.llm.tables import saved, small

FANOUT = 16
_PATH = "array<struct<left:string,right:string>>"


def row_digest(fields: list[str]) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes before it, or ``-`` for a null."""
    values = [F.col(f"`{f}`").cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the given order, from 0; no task sorts more than its part of them."""
    parts = saved(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "sorted_parts")
    before = parts.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.withColumn("_within", within).join(F.broadcast(before), "_part").withColumn(
        "place", F.col("_before") + F.col("_within") - 1).drop("_part", "_within", "_before")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes that cover ``width`` leaves each, in trees that have more than one node below them."""
    members = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    return nodes.filter(F.col("leaves") > width // FANOUT).groupBy(
        "tree", "leaves", F.expr(f"low div {width}").alias("bucket")).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), members.alias("members")).drop("bucket").withColumn(
        "digest", F.sha2(F.array_join("members.digest", ""), 256))


def _levels(leaves: DataFrame) -> list[tuple[int, DataFrame]]:
    """The inner nodes of all trees, level by level from the leaves up, each with its width."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, width, nodes = [], FANOUT, leaves
    while width // FANOUT < most:
        nodes = saved(_parents(nodes, width), "merkle_level")
        levels.append((width, nodes))
        width *= FANOUT
    return levels


def _with_paths(nodes: DataFrame, width: int, above: DataFrame | None, tops: DataFrame) -> DataFrame:
    """``nodes``, which cover ``width`` leaves each, with ``subroot`` and the siblings on their way up as ``path``.

    ``above`` holds the next level with its paths, ``tops`` the path of each tree's root.
    """
    columns = nodes.columns
    roots = nodes.filter(F.col("leaves") <= width).join(tops, "tree").select(*columns, "subroot", "path")
    if above is None:
        return roots
    bucket = f"div {width * FANOUT}"
    parents = above.select(F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.col("high").alias("_high"),
                           F.expr(f"low {bucket}").alias("_bucket"), F.col("members").alias("_members"), "subroot", F.col("path").alias("_path"))
    contained = ((F.col("tree") == F.col("_tree")) & (F.expr(f"low {bucket}") == F.col("_bucket"))
                 & (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high")))

    def digests(which) -> Column:
        return F.array_join(F.transform(F.filter("_members", which), lambda m: m["digest"]), "")

    siblings = F.struct(digests(lambda m: m["high"] < F.col("low")).alias("left"),
                        digests(lambda m: m["low"] > F.col("high")).alias("right"))
    return nodes.filter(F.col("leaves") > width).join(parents, contained).select(
        *columns, "subroot", F.concat(F.array(siblings), "_path").alias("path")).unionByName(roots)


def _inner_paths(levels: list[tuple[int, DataFrame]], tops: DataFrame) -> DataFrame | None:
    """The lowest inner level with the paths of its nodes."""
    above = None
    for width, nodes in reversed(levels):
        above = saved(_with_paths(nodes, width, above, tops), "merkle_paths")
    return above


def _roots(leaves: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """tree and digest of every tree's root; a lone leaf is its own."""
    found = leaves.filter(F.col("leaves") == 1).select("tree", "digest")
    for width, nodes in levels:
        found = found.unionByName(nodes.filter(F.col("leaves") <= width).select("tree", "digest"))
    return found


@dataclass(frozen=True)
class Manifest:
    """Root, leaves and inner nodes of a dataset, the last two as tables."""

    root: str | None
    fields: list[str]
    id_col: str
    leaves: DataFrame
    parents: DataFrame | None
    tops: DataFrame


def _numbered_ids(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``copy``: how many rows with the same id come before, by digest."""
    again = saved(leaves.groupBy("id").agg(F.count("*").alias("_n")).filter("_n > 1"), "repeated_ids")
    if again.isEmpty():
        return leaves.withColumn("copy", F.lit(0).cast("long"))
    rows = saved(placed(leaves, ["id", "digest"]), "numbered_ids")
    firsts = rows.groupBy("id").agg(F.min("place").alias("_first")).withColumnRenamed("id", "_id")
    return rows.join(firsts, F.col("id").eqNullSafe(F.col("_id"))).withColumn(
        "copy", F.col("place") - F.col("_first")).drop("place", "_id", "_first")


def build_manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """The manifest of ``docs``, whose leaves are digests of ``fields``.

    Leaves ascend by id in their group (null first, rows with one id by digest), groups by their UTF-8 bytes
    (null first).  An empty table has no root.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest(fields).alias("digest"))
    rows = saved(placed(rows, ["group", "id", "digest"]), "merkle_leaves")
    groups = saved(rows.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("leaves")), "merkle_groups")
    group = groups.withColumnRenamed("group", "_group")
    leaves = saved(rows.join(small(group), F.col("group").eqNullSafe(F.col("_group"))).withColumn(
        "low", F.col("place") - F.col("tree")).select("id", "tree", "leaves", "low", F.col("low").alias("high"), "digest"),
        "merkle_leaves")
    levels = _levels(leaves)

    # A group's number is the place of its first row, so the upper tree takes groups in the order of their numbers.
    subroots = saved(placed(_roots(leaves, levels), ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("leaves"), F.col("place").alias("low"),
        F.col("place").alias("high"), "digest", F.col("tree").alias("group_tree")), "merkle_subroots")
    upper = _levels(subroots)
    top = _roots(subroots, upper).select("tree", F.col("digest").alias("subroot"), F.array().cast(_PATH).alias("path"))
    root = top.first()
    tops = saved(_with_paths(subroots, 1, _inner_paths(upper, top), top).select(
        F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), "path"), "merkle_group_paths")
    return Manifest(root["subroot"] if root else None, fields, id_col, leaves, _inner_paths(levels, tops), tops)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """One row per row of the manifest or of ``docs``: whether it is still as the manifest has it.

    ``leaf``, ``subroot`` (of its group), ``root`` and ``siblings`` (the digests of its proof, in a row) are the manifest's;
    ``folded_root`` follows from the row as it is in ``docs``, and ``verified`` tells if it equals the root.
    Rows are matched by id, those with one id in the order of their digests.  A row that only one side has is not
    verified and has no folded root.
    """
    now = docs.select(F.col(manifest.id_col).alias("id"), row_digest(manifest.fields).alias("digest"))
    now = _numbered_ids(saved(now, "rows_to_verify")).select(
        F.col("id").alias("_id"), F.col("copy").alias("_copy"), F.col("digest").alias("now"))
    leaves = _numbered_ids(manifest.leaves)
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    known = leaves.join(now, same, "left").drop("_id", "_copy", "copy")
    added = now.join(leaves, same, "left_anti").select(
        F.col("_id").alias(manifest.id_col), *(F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot")),
        F.lit(manifest.root).cast("string").alias("root"),
        *(F.lit(None).cast("string").alias(c) for c in ("siblings", "folded_root")), F.lit(False).alias("verified"))
    path = F.col("path")
    rows = _with_paths(known, 1, manifest.parents, manifest.tops).select(
        F.col("id").alias(manifest.id_col), F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "").alias("siblings"),
        F.when(F.col("now").isNotNull(), folded(F.col("now"), path)).alias("folded_root"))
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).unionByName(added)
