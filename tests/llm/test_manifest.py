"""The hash tree against one that is built level by level for every version."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.manifest import folded, grow, hash_tree, with_leaf

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, at):
    """The top of a list of nodes, and the siblings on the way from one of them."""
    beside = []
    while len(nodes) > 1:
        run = at // 2 * 2
        beside += [n for i, n in enumerate(nodes[run : run + 2], run) if i != at]
        nodes, at = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], beside


def plain(rows, change):
    """For each row: leaf, subroot, root, siblings, and the root of a whole tree built with the row changed."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    branches = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    tops = [climb([leaf(r) for r in rows], 0)[0] for rows in branches]
    for b, rows in enumerate(branches):
        leaves = [leaf(r) for r in rows]
        root, upper = climb(tops, b)
        for i, row in enumerate(rows):
            subroot, lower = climb(leaves, i)
            other = climb([*leaves[:i], leaf(change(row)), *leaves[i + 1 :]], i)[0]
            yield row[0], leaves[i], subroot, root, "".join(lower + upper), climb([*tops[:b], other, *tops[b + 1 :]], b)[0]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_tree_equals_one_built_for_every_version(spark, height):
    rng = np.random.default_rng(5)
    rows = [(i, "s", str(rng.choice(["de", "en", "ö"])), int(rng.integers(9)), "word " * (i % 4)) for i in range(37)]
    rows += [(100, None, None, None, None), (101, "", "fr", 3, ""), (102, "s", "en", None, "日本 🙂"), (103, "a", "en", 1, "x"), (103, "a", "en", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"digest": F.lit("x"), "tree": F.lit(1), "key": F.lit(None).cast("int")})
    change = lambda r: r if r[3] is None or r[0] % 3 else (*r[:3], r[3] + 1, r[4])
    n = F.col("n_chars")
    got = hash_tree(docs, changes={"n_chars": F.when(F.col("doc_id") % 3 == 0, n + 1).otherwise(n)}, block_height=height).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, "".join(r.path), r.changed_root) for r in got) == sorted(plain(rows, change))
    assert all(folded(r.leaf, r.path) == r.root for r in got)
    assert {r.doc_id for r in got if r.changed_root != r.root} == {i for i in range(0, 37, 3)}


def test_lone_rows_and_tables_without_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    alone = hash_tree(spark.createDataFrame([(None, None, None, None, None)], schema)).first()
    assert alone.leaf == alone.subroot == alone.root == alone.changed_root == h("-" * 5) and alone.path == []
    assert hash_tree(spark.createDataFrame([], schema)).collect() == []


def test_versions_share_all_nodes_but_those_above_the_leaf():
    tree = grow([h(str(i)) for i in range(11)], 4)
    version = with_leaf(tree, 4, 9, "x")

    def nodes(node):
        return {id(node)} | {i for child in node[1:] if child for i in nodes(child)}

    assert len(nodes(version) - nodes(tree)) == 5
    assert version == grow([*[h(str(i)) for i in range(9)], "x", h("10")], 4)
