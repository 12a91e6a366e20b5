"""A Merkle manifest of a table: one root digest that pins every row, and a short proof for each row.

Rows are grouped (for example by source) and ordered by key inside their group.  Every 16 consecutive
nodes become one digest of their digests until one is left per group, and the groups' digests are joined
the same way into the root.  A later copy of the table is checked row by row against the root.

A group may hold a third of all rows, so no task sees a whole group.  Rows are numbered across tasks and
cut into aligned blocks of 4,096.  One builder per block appends its nodes to the block's log in the order
in which they are completed (postorder), and the blocks' last nodes are the leaves of the next tier.  The
place of any node in a log follows from the sizes of the subtrees before it, so proofs are read from the
logs without an index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize
from barhouse.operators.ordinal import global_ordinal

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS
HEX = 64  # characters of a digest

_PROVED = "key string, leaf string, claimed string, subroot string, root string, proof string, folded_root string"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each column as its UTF-8 length, a colon and its text, or ``-`` if NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _join(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How often ``leaves`` nodes are joined by sixteens until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def postorder_log(leaves: Sequence[str], levels: int) -> str:
    """All nodes over ``leaves``, each written as soon as everything below it is."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(_join(run), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return "".join(log)


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the ``index``-th node of ``level`` stands in the log over ``leaves`` leaves.

    Up to its own level every node that starts before its end is complete; of the higher levels, only
    the nodes that end where it starts.
    """
    start = index * FAN**level
    end = min(start + FAN**level, leaves)
    below = sum(-(-end // FAN**j) for j in range(level + 1))
    return below + sum(start // FAN**j for j in range(level + 1, levels + 1)) - 1


def siblings(log: str, leaves: int, levels: int) -> list[list[str]]:
    """For every leaf, the digests left of its path and right of it, in turn, level by level."""
    paths: list[list[str]] = [[] for _ in range(leaves)]
    count = leaves
    for level in range(levels):
        places = [HEX * log_position(level, i, leaves, levels) for i in range(count)]
        nodes = [log[p : p + HEX] for p in places]
        sides = [("".join(nodes[i - i % FAN : i]), "".join(nodes[i + 1 : i - i % FAN + FAN])) for i in range(count)]
        for leaf, path in enumerate(paths):
            path.extend(sides[leaf // FAN**level])
        count = -(-count // FAN)
    return paths


def fold(leaf: str, path: Sequence[str]) -> str:
    """The top digest that a leaf and its siblings give."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = _join((left, leaf, right))
    return leaf


def _logs(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([postorder_log(list(d), int(n)) for d, n in zip(digests, levels)], dtype=object)


def _tier(nodes: DataFrame) -> DataFrame:
    """One log per block of ``nodes`` (tree, size, position, digest), where ``size`` counts the tree's nodes."""
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("members"))
    levels = F.lit(BLOCK_LEVELS)
    for fewer in range(BLOCK_LEVELS - 1, -1, -1):
        levels = F.when(F.col("size") <= FAN**fewer, fewer).otherwise(levels)
    return materialize(blocks.withColumn("levels", levels).select(
        "tree", "size", "block", "levels", F.size("members").alias("leaves"), F.pandas_udf(_logs, "string")("members.digest", "levels").alias("log")))


def _tops(tier: DataFrame) -> DataFrame:
    """The last node of every block, as the nodes of the next tier."""
    return tier.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
                       F.substring("log", -HEX, HEX).alias("digest"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Tiers of logs from ``nodes`` up to one top node per tree."""
    tiers = [_tier(nodes)]
    while not tiers[-1].where("block > 0").isEmpty():
        tiers.append(_tier(_tops(tiers[-1])))
    return tiers


def _node_paths(blocks: DataFrame) -> DataFrame:
    """The siblings (``path``) from every node under ``blocks`` up to the root, given each block's own path."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                paths = siblings(b.log, b.leaves, b.levels)
                first = b.block * BLOCK
                yield pd.DataFrame({"tree": b.tree, "position": range(first, first + b.leaves), "path": [p + list(b.path) for p in paths]})

    return blocks.select("tree", "block", "leaves", "levels", "log", "path").mapInPandas(
        extend, "tree long, position long, path array<string>")


def _with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest tier, each with the path above it; ``above`` holds the path above each tree."""
    blocks = tiers[-1].join(above, "tree")
    for lower in reversed(tiers[:-1]):
        blocks = lower.join(_node_paths(blocks).withColumnRenamed("position", "block"), ["tree", "block"])
    return blocks


@dataclass
class Manifest:
    """The stored manifest of a table: its root, its numbered rows and the logs of its blocks."""

    root: str
    rows: DataFrame  # key, tree, position, digest
    blocks: DataFrame  # tree, block, leaves, levels, log, path (above the block), subroot

    def proofs(self, claims: DataFrame) -> DataFrame:
        """Every row of the manifest with its proof, checked against ``claims`` (key, digest).

        ``proof`` holds the siblings' digests from the leaf up, left to right; ``folded_root`` is what
        the claimed digest and the proof give, and equals ``root`` only if the row is unchanged.  A row
        without a claim has NULL there.  Of several claims for one key the least digest counts.
        """
        root = self.root

        def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for b in batch.itertuples():
                    paths = [p + list(b.path) for p in siblings(b.log, b.leaves, b.levels)]
                    members = sorted(b.members, key=lambda m: m["position"])
                    yield pd.DataFrame({
                        "key": [m["key"] for m in members], "leaf": [m["digest"] for m in members],
                        "claimed": [m["claimed"] for m in members], "subroot": b.subroot, "root": root,
                        "proof": ["".join(p) for p in paths],
                        "folded_root": [None if m["claimed"] is None else fold(m["claimed"], p) for m, p in zip(members, paths)]})

        one = claims.groupBy(F.col("key").alias("_key")).agg(F.min("digest").alias("claimed"))
        members = self.rows.join(one, F.col("key").eqNullSafe(F.col("_key")), "left").groupBy(
            "tree", F.floor(F.col("position") / BLOCK).alias("block")
        ).agg(F.collect_list(F.struct("position", "key", "digest", "claimed")).alias("members"))
        return self.blocks.join(members, ["tree", "block"]).select(
            "leaves", "levels", "log", "path", "subroot", "members").mapInPandas(prove, _PROVED)


def build_manifest(table: DataFrame, columns: Sequence[str], *, key: str, group: str) -> Manifest:
    """The manifest of ``table``: leaves digest ``columns``, ordered by ``key`` within each ``group``.

    A NULL group comes first, and so does a NULL key.  Rows with one key stand in the order of their
    digests, so equal tables have equal roots whatever the order of their rows.  A group of one row is its
    own subroot, one group's subroot is the root, and the root of an empty table is the digest of an empty
    text.  Keys are returned as text.  Other columns are ignored, whatever their names.
    """
    leaves = table.select(F.col(group).alias("group"), F.col(key).alias("key"), row_digest(columns).alias("digest"))
    numbered = materialize(global_ordinal(leaves, "at", [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]))
    groups = numbered.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    trees = materialize(global_ordinal(groups, "tree", [F.col("first")]).withColumnRenamed("group", "_group"))
    rows = materialize(numbered.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        F.col("key").cast("string").alias("key"), "tree", "size", (F.col("at") - F.col("first")).alias("position"), "digest"))
    tiers = _tiers(rows.select("tree", "size", "position", "digest"))
    subroots = materialize(_tops(tiers[-1]).select("tree", F.col("digest").alias("subroot")))
    over = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"),
                           F.col("tree").alias("position"), F.col("subroot").alias("digest"))
    top = _tiers(over)
    last = _tops(top[-1]).first()
    root = last["digest"] if last else _join(())
    whole = top[-1].select("tree").distinct().withColumn("path", F.array().cast("array<string>"))
    above = _node_paths(_with_paths(top, whole)).select(F.col("position").alias("tree"), "path")
    return Manifest(root, rows, materialize(_with_paths(tiers, above).join(subroots, "tree")))
