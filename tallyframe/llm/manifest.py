"""A hash tree over the rows of a table, and what its root becomes when single rows change.

Rows are leaves, in order of their key within each branch (such as a language).
Every two nodes in a row hash to their parent, a last one left over by itself; the
tops of the branches are hashed together in the same way.  Whoever holds the root
can check a row with the few digests beside its path (``folded``).

The tree is persistent: a changed leaf copies only the nodes above it and shares
all others, so many versions of a tree live side by side.  Blocks of 4096
consecutive nodes grow in one task each, however large a branch is, and their
tops are the nodes of the next layer.  A version continues there along the path
of its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyframe.operators.ids import dense_ids
from tallyframe.session import new_work_dir

#: Levels of the tree that one task grows at a time.
BLOCK_HEIGHT = 12

#: A digest and the two nodes below it; leaves have none, and the last node of a level may have one.
Node = tuple[str, "Node | None", "Node | None"]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _parent(left: Node, right: Node | None = None) -> Node:
    return _digest(left[0] + (right[0] if right else "")), left, right


def grow(leaves: list[str], height: int) -> Node:
    """The tree over ``leaves`` that is ``height`` levels high."""
    nodes: list[Node] = [(leaf, None, None) for leaf in leaves]
    for _ in range(height):
        nodes = [_parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(tree: Node, height: int, at: int, leaf: str) -> Node:
    """The version of a tree whose leaf ``at`` differs.  It shares every node that does not lie above that leaf."""
    if not height:
        return leaf, None, None
    _, left, right = tree
    if at >> (height - 1) & 1:
        return _parent(left, with_leaf(right, height - 1, at, leaf))
    return _parent(with_leaf(left, height - 1, at, leaf), right)


def paths(tree: Node, height: int, above: list[str]) -> Iterator[list[str]]:
    """For each leaf, what stands before and after its path's digest on each level, upwards, then ``above``."""
    if not height:
        yield above
        return
    _, left, right = tree
    yield from paths(left, height - 1, ["", right[0] if right else "", *above])
    if right:
        yield from paths(right, height - 1, [left[0], "", *above])


def folded(leaf: str, path: list[str]) -> str:
    """The root that a leaf leads to by its path."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        leaf = _digest(before + leaf + after)
    return leaf


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over each value's length in bytes, a colon and the value, or a dash for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class _Blocks:
    """Works on blocks of nodes that are at most ``step`` levels high, each in one task."""

    def __init__(self, step: int):
        self._step = step

    def _tree(self, nodes: pa.Table) -> tuple[pa.Table, Node, int]:
        """A block's nodes in order, their tree and its height, which is less than a step only if a branch has one block."""
        nodes = nodes.sort_by("at")
        height = min(self._step, (nodes["size"][0].as_py() - 1).bit_length())
        return nodes, grow(nodes["digest"].to_pylist(), height), height

    def _top(self, nodes: pa.Table) -> pa.Table:
        nodes, tree, _ = self._tree(nodes)
        first = nodes.slice(0, 1).to_pylist()[0]
        size = -(-first["size"] >> self._step)
        return pa.Table.from_pylist([{"tree": first["tree"], "at": first["at"] >> self._step, "size": size, "digest": tree[0]}])

    def _inner(self, nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes, tree, height = self._tree(nodes)
        found = pa.array(paths(tree, height, block["path"][0].as_py()), pa.list_(pa.string()))
        top = pa.array([block["subroot"][0].as_py()] * len(nodes), pa.string())
        return pa.table({"tree": nodes["tree"], "at": nodes["at"], "digest": nodes["digest"], "subroot": top, "path": found})

    def _leaves(self, nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes, tree, height = self._tree(nodes)
        above, subroot = block["path"][0].as_py(), block["subroot"][0].as_py()
        root = folded(tree[0], above)
        roots = [
            folded(with_leaf(tree, height, at % (1 << self._step), leaf)[0], above) if leaf else root
            for at, leaf in zip(nodes["at"].to_pylist(), nodes["changed"].to_pylist(), strict=True)
        ]
        found = pa.array(paths(tree, height, above), pa.list_(pa.string()))
        columns = [nodes["key"], nodes["digest"], pa.array([subroot] * len(nodes), pa.string()), found, pa.array(roots, pa.string())]
        return pa.table(columns, names=["key", "leaf", "subroot", "path", "changed_root"])

    def _dealt(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("block", F.shiftright("at", self._step)).groupBy("tree", "block")

    def layers(self, nodes: DataFrame, size: int) -> list[DataFrame]:
        """``nodes`` of trees with at most ``size`` each, and the layers above, up to the one with a node for each tree."""
        found, top = [nodes], self._top
        while size > 1:
            tops = self._dealt(found[-1]).applyInArrow(lambda block: top(block), "tree long, at long, size long, digest string")
            found.append(_kept(tops, "tree-layer"))
            size = -(-size >> self._step)
        return found

    def inner_paths(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """Nodes with their paths, from those of the layer above."""
        inner, schema = self._inner, "tree long, at long, digest string, subroot string, path array<string>"
        return self._dealt(nodes).cogroup(above.groupBy("tree", "at")).applyInArrow(lambda a, b: inner(a, b), schema)

    def leaf_paths(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """Leaves with their paths and the roots of their changed versions, from the paths of the layer above."""
        leaves, text = self._leaves, StringType()
        types = {"key": nodes.schema["key"].dataType, "leaf": text, "subroot": text, "path": ArrayType(text), "changed_root": text}
        schema = StructType([StructField(name, kind) for name, kind in types.items()])
        return self._dealt(nodes).cogroup(above.groupBy("tree", "at")).applyInArrow(lambda a, b: leaves(a, b), schema)


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_tree(
    docs: DataFrame,
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    branch: str = "lang",
    key: str = "doc_id",
    changes: dict[str, Column] | None = None,
    block_height: int = BLOCK_HEIGHT,
) -> DataFrame:
    """The hash tree over the rows of ``docs``: ``key, leaf, subroot, root, path, changed_root`` for each.

    A leaf is the digest of the row's ``fields``.  ``path`` leads from it to
    ``root`` (see ``folded``) by way of ``subroot``, the top of its branch.
    ``changes`` gives fields other values; ``changed_root`` is the root if this row
    alone had them, and the root itself where they change nothing.

    Branches and keys ascend, nulls first; rows that repeat a key are ordered by
    their digest, and each is a leaf.  A table without rows has no tree.
    """
    changes = changes or {}
    values, others = [F.col(f) for f in fields], [changes.get(f, F.col(f)) for f in fields]
    differs = F.lit(False)
    for f, other in changes.items():
        differs |= ~F.col(f).eqNullSafe(other)
    rows = docs.select(
        F.col(branch).alias("branch"),
        F.col(key).alias("key"),
        row_digest(values).alias("digest"),
        F.when(differs, row_digest(others)).alias("changed"),
    )
    order = [F.col("branch").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    numbered = dense_ids(rows, order, 0, "number")
    found = numbered.groupBy(F.col("branch").alias("name")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    branches = _kept(dense_ids(found, [F.col("first")], 0, "tree"), "tree-branches")
    count, largest = branches.agg(F.count("*"), F.max("size")).first()
    leaves = numbered.join(branches, F.col("branch").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "size", "key", "digest", "changed"
    )

    blocks, zero = _Blocks(block_height), F.lit(0).cast("long")
    lower = blocks.layers(leaves, largest or 0)
    subroots = lower[-1].select(zero.alias("tree"), F.col("tree").alias("at"), F.lit(count).alias("size"), "digest")
    upper = blocks.layers(subroots, count)
    root = upper[-1].select("digest").first()

    above = upper[-1].selectExpr("tree", "at", "digest", "CAST(NULL AS STRING) AS subroot", "CAST(array() AS array<string>) AS path")
    for nodes in reversed(upper[:-1]):
        above = blocks.inner_paths(nodes, above)
    above = above.select(F.col("at").alias("tree"), zero.alias("at"), F.col("digest").alias("subroot"), "path")
    for nodes in reversed(lower[1:-1]):
        above = blocks.inner_paths(nodes, above)
    return blocks.leaf_paths(leaves, above).select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path", "changed_root"
    )
