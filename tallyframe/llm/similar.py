"""Documents linked by the Jaccard similarity of their five-word shingles.

Finding the documents that share at least T of a document's shingles is a
T-occurrence problem.  It is solved with DivideSkip (Li, Lu and Lu, 2008) in
blocks: the inverted lists of a document's rarer shingles are merged, and only
the documents found often enough there are looked up in its longest lists.

What makes blocks small:

* Documents with equal shingle sets count as one.
* Of each set, only the shingles with the least hashes are looked at first, about
  a third.  The others are too few to hold all that two similar documents
  have in common, so a known number of the first are common to both.  A document
  that shares fewer of them with any others is linked with nothing.
* The others meet in a block if they share one of the rarest of these shingles,
  directly or through others.  Documents that only have passages in common can
  form long chains of that kind.  Where a block grows too large, its documents
  meet once for each rare shingle instead, if that leaves fewer to compare.

None of these steps loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.joins import join_totals, written
from tallyframe.llm.words import Words, strings

SHINGLE = 5
#: Per cent of the union that two linked documents share.
SIMILAR = 80
#: Similar documents have at least this many of the shingles looked at first in common, or all that they share if those are fewer.
SAMPLE = 32
#: Shingles in a block's half; larger blocks are taken apart and compared half by half.
BLOCK = 1_000_000

_UPPER = bytes(range(256)).lower()


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, with A-Z in lower case; those of a short text are its words as one."""
    words = Words(text.encode().translate(_UPPER))
    return np.unique(words.hashes(min(SHINGLE, len(words)))) if len(words) else np.zeros(0, dtype=np.uint64)


def _left_out(size: int, sample: int | None) -> int:
    """How many of a set's shingles, those with the greatest hashes, the search for candidates can do without.

    Similar documents share at least ``common`` shingles, by the size of the larger
    one.  It leaves out no fewer than the other, so the rest of that number is among
    the first of both.
    """
    common = -(-SIMILAR * size // 100)
    return 0 if sample is None else common - min(common, max(sample, common // 6))


def _describe(texts: pa.Array, size: int | None) -> pa.Array:
    sizes, keys, samples = [], [], []
    for text in strings(texts):
        found = shingles(text)
        sizes.append(len(found))
        with np.errstate(over="ignore"):
            keys.append((int(found.sum(dtype=np.uint64)), int((found * (found >> np.uint64(31) | np.uint64(1))).sum(dtype=np.uint64))))
        level = _left_out(len(found), size)
        samples.append([{"level": level, "tokens": found[: len(found) - level].view(np.int64)}] if len(found) else [])
    key = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    sample_type = pa.list_(pa.struct([("level", pa.int32()), ("tokens", pa.list_(pa.int64()))]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(samples, sample_type)],
        names=["n_shingles", "key1", "key2", "samples"],
    )


def _described(text: Column, sample: int | None) -> Column:
    fields = "n_shingles long, key1 long, key2 long, samples array<struct<level int, tokens array<long>>>"

    @F.arrow_udf(fields)
    def describe(texts: pa.Array) -> pa.Array:
        return _describe(texts, sample)

    return describe(text)


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Rows ``doc, token``: shingles by which documents that may be similar meet, from rows ``doc, n_shingles, samples``.

    Similar documents have ``common`` shingles of their samples in common, or more.
    So each can do without its most frequent ones, up to one fewer than that, and
    both keep the rarest that they share.
    """
    tokens = sets.select("doc", F.explode("samples.tokens").alias("tokens")).select("doc", F.explode("tokens").alias("token"))
    common = F.min(F.expr(f"int(n_shingles - n_shingles * {100 - SIMILAR} div 100 - level)")).alias("common")
    least = sets.select("doc", "n_shingles", F.explode("samples.level").alias("level")).groupBy("doc").agg(common)
    shared = tokens.groupBy("token").agg(F.count("*").alias("docs")).filter("docs > 1")
    ranked = F.sort_array(F.collect_list(F.struct("docs", "token"))).alias("ranked")
    keep = F.size("ranked") - F.col("common") + 1
    kept = (
        join_totals(tokens, shared, "token")
        .groupBy("doc")
        .agg(ranked)
        .join(least, "doc")
        .filter(keep > 0)
        .select("doc", F.explode(F.slice("ranked", F.lit(1), keep)).alias("t"))
        .select("doc", "t.token")
    )
    return written(kept, "shared-shingles")


def _stars(rare: DataFrame) -> DataFrame:
    """Edges ``a, b`` between each document and the least one with each of its rare shingles."""
    first = rare.groupBy("token").agg(F.min("doc").alias("first"))
    return join_totals(rare, first, "token").filter("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()


def blocks(members: DataFrame, rare: DataFrame) -> DataFrame:
    """Rows ``block, doc, n_shingles``: documents to compare with each other, from rows ``doc, n_shingles, component``.

    Similar documents share a block at least once.  The work on a block grows with
    the square of its shingles, which decides between a large component and the
    groups that share a rare shingle in it: copies stay together, chains fall apart.
    """
    total = F.sum("n_shingles").cast("double")
    sizes = written(members.groupBy("component").agg(total.alias("size")).filter(F.col("size") > BLOCK), "large-blocks")
    together = members.select(F.xxhash64("component").alias("block"), "doc", "n_shingles", "component")
    if sizes.isEmpty():
        return together.drop("component")
    crowded = rare.join(members.join(sizes, "component"), "doc")
    crowded = written(crowded.withColumn("block", F.xxhash64("component", "token")).drop("token"), "crowded-documents")
    groups = written(crowded.groupBy("block", "component", "size").agg(total.alias("met"), F.count("*").alias("docs")).filter("docs > 1"), "shingle-groups")
    apart = groups.groupBy("component", "size").agg(F.sum(F.col("met") * F.col("met")).alias("work")).filter("work < size * size")
    apart = written(apart.select("component"), "blocks-apart")
    met = crowded.join(apart, "component").join(groups.select("block"), "block").select("block", "doc", "n_shingles")
    return together.join(apart, "component", "left_anti").drop("component").unionByName(met)


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Each position whose set is similar to others, directly or through more, with the least position of its group."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    values, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(token, kind="stable")
    lists, counts = owner[by_token], np.bincount(token, minlength=len(values))
    starts = np.concatenate([[0], np.cumsum(counts)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(order))
    for x in range(1, len(order)):
        own = token[bounds[x] : bounds[x + 1]]
        need = -(-SIMILAR * len(own) // 100)
        own = own[counts[own] > 1]
        if len(own) < need:
            continue
        own = own[np.argsort(counts[own], kind="stable")]
        n_long = min(need - 1, int(need / (np.log2(counts[own[-1]]) + 1)))
        short, long = own[: len(own) - n_long], np.sort(own[len(own) - n_long :])
        lengths = counts[short]
        at = np.repeat(starts[short] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        merged = np.bincount(lists[at], minlength=len(order))[:x]
        found = np.flatnonzero((merged >= need - n_long) & (100 * sizes[:x] >= SIMILAR * sizes[x]))
        for y in found[np.argsort(-merged[found], kind="stable")].tolist():
            if root[y] == root[x]:
                continue
            other = token[bounds[y] : bounds[y + 1]]
            hits = np.searchsorted(other, long).clip(max=len(other) - 1)
            common = int(merged[y]) + int((other[hits] == long).sum())
            if 100 * common >= SIMILAR * (sizes[x] + sizes[y] - common):
                root[root == root[x]] = root[y]
    least = np.full(len(order), len(order))
    np.minimum.at(least, root, order)
    return [(own, int(first)) for own, first in zip(order, least[root], strict=True) if own != first]


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block, whose rows ``block, i, j, doc, text`` come together."""
    key, docs, sets = None, [], []

    def found() -> pa.RecordBatch:
        pairs = [(docs[x], docs[y]) for x, y in linked(sets)] if len(docs) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
        for own, doc, text in zip(keys, batch.column(3).to_pylist(), strings(batch.column(4))):
            if own != key:
                yield found()
                key, docs, sets = own, [], []
            if not docs or docs[-1] != doc:
                docs.append(doc)
                sets.append(shingles(text))
    yield found()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int | None = SAMPLE) -> DataFrame:
    """Group documents that are linked directly or through others: ``id, n_shingles, component_id`` for every row.

    Candidates are found by a part of each document's shingles, in which similar ones
    share ``sample`` or more, or by all of them if it is None.  Neither loses a link:
    a larger part costs larger shuffles and tells common passages better from copies.

    A component is named by its least id.  Texts without words are linked with
    nothing and name themselves.  Rows that repeat an id or a text keep a row each;
    a row without an id takes part under the least id of its equals, if any has one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    described = written(texts.select("doc", _described(F.col("text"), sample).alias("s")).select("doc", "s.*"), "shingle-sets")
    equals = described.filter("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc").alias("first"))
    rows = join_totals(described.select("doc", "n_shingles", "key1", "key2"), equals, "key1", "key2", how="left")
    # Copies are few in most tables; to leave them out, the samples of all others need no shuffle then.
    copies = written(rows.filter("doc <> first").select("doc", "key1", "key2").distinct(), "copies")

    different = described.filter("doc is not null and n_shingles > 0").join(copies, ["doc", "key1", "key2"], "left_anti")
    rare = _rare_shingles(different.select("doc", "n_shingles", "samples"))
    members = components(_stars(rare)).join(different.select("doc", "n_shingles"), F.col("doc") == F.col("node"))
    members = blocks(members.select("doc", "n_shingles", "component"), rare)
    halves = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("halves"))
    half = F.pmod(F.xxhash64("doc"), F.col("halves")).cast("int")
    placed = (
        join_totals(members, halves, "block")
        .withColumn("half", half)
        .select("block", "doc", "half", F.explode(F.sequence(F.lit(0), F.col("halves") - 1)).alias("other"))
        .select("doc", "block", F.least("half", "other").alias("i"), F.greatest("half", "other").alias("j"))
    )
    links = (
        placed.join(texts, "doc")
        .select("block", "i", "j", "doc", "text")
        .repartition("block", "i", "j")
        .sortWithinPartitions("block", "i", "j", "doc")
        .mapInArrow(_link_blocks, "a long, b long")
    )
    found = components(links)
    return (
        rows.join(found, F.col("first") == F.col("node"), "left")
        .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "first", "doc").alias("component_id"))
    )
