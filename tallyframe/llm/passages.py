"""Removal of passages that documents repeat word for word.

A passage is a window of 35 words that starts in two or more places.

1. Every document contributes a few of its eight-word phrases, chosen by hash so
   that equal passages contribute equal phrases.  Those counted twice or more
   are confirmed as recurring.
2. Each document goes to the shard of its text, and with it the recurring phrases
   it holds.  A shard's task compiles them into Aho-Corasick automata and streams
   its documents through, which locates every occurrence.
3. The windows around the occurrences are counted over all shards; those that
   start in two or more places are removed.

Only windows around recurring phrases are ever shuffled, and equal texts go
through the automata once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.joins import join_totals
from tallyframe.llm.words import Words, covered, strings, winnow
from tallyframe.session import new_work_dir

WINDOW, PHRASE = 35, 8
#: Characters of text whose phrases share an automaton.
SHARD = 2_000_000


def _chosen(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases that represent a text: one at least in each window."""
    hashes = words.hashes(PHRASE)
    at = winnow(hashes, WINDOW - PHRASE + 1)
    return at, hashes[at].view(np.int64)


def _phrases(texts: pa.Array) -> pa.Array:
    """The hashes of each text's phrases, those that it holds repeatedly twice."""
    found, offsets = [np.zeros(0, dtype=np.int64)], [0]
    for text in strings(texts):
        values, counts = np.unique(_chosen(Words(text))[1], return_counts=True)
        found += [values, values[counts > 1]]
        offsets.append(offsets[-1] + len(values) + int((counts > 1).sum()))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))


def _occurrences(documents: list[tuple[Words, np.ndarray]]) -> Iterator[np.ndarray]:
    """For each document, the words at which a recurring phrase of any of the documents starts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words, recurring in documents:
        at, hashes = _chosen(words)
        for start in at[np.isin(hashes, recurring)].tolist():
            automaton.add_word(f" {b' '.join(words.words[start : start + PHRASE]).decode()} ")
    automaton.make_automaton()
    for words, _ in documents:
        text = b" ".join([b"", *words.words, b""]).decode()
        ends = np.array([end for end, _ in automaton.iter(text)], dtype=np.int64)
        # A match ends with the space after the phrase; spaces before it count the words.
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 32)
        yield np.searchsorted(spaces, ends) - PHRASE


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ``key, copies, recurring, text``: the windows around recurring phrases as ``window, key, start, copies``."""
    documents, labels, size, last = [], [], 0, None

    def windows() -> Iterator[pa.RecordBatch]:
        for (words, _), (key, copies), at in zip(documents, labels, _occurrences(documents), strict=True):
            hashes = words.hashes(WINDOW)
            # A window holds the phrase if it starts up to WINDOW - PHRASE words before it.
            near = np.flatnonzero(covered(np.unique(at), WINDOW - PHRASE + 1, len(hashes) + WINDOW - PHRASE)[WINDOW - PHRASE :])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[near].view(np.int64)), pa.array(np.full(len(near), key)), pa.array(near.astype(np.int32)), pa.array(np.full(len(near), copies, dtype=np.int32))],
                names=["window", "key", "start", "copies"],
            )

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in (0, 1)]
        for key, copies, recurring, text in zip(*columns, batch.column(2), strings(batch.column(3)), strict=True):
            if key == last:
                continue
            last = key
            documents.append((Words(text), recurring.values.to_numpy()))
            labels.append((key, copies))
            size += len(text)
            if size >= SHARD:
                yield from windows()
                documents, labels, size = [], [], 0
    if documents:
        yield from windows()


def _without(texts: pa.Array, starts: pa.Array, copied: pa.Array) -> pa.Array:
    rows = []
    for text, own, all_copied in zip(strings(texts), starts, copied.to_pylist(), strict=True):
        words = text.encode().split()
        gone = np.zeros(len(words), dtype=bool)
        if all_copied and len(words) >= WINDOW:
            gone[:] = True
        elif own.is_valid:
            gone = covered(own.values.to_numpy(), WINDOW, len(words))
        kept = b" ".join(word for word, out in zip(words, gone.tolist(), strict=True) if not out) if gone.any() else b" ".join(words)
        rows.append((len(words), int(gone.sum()), kept.decode()))
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a repeated window: ``id, n_words, n_removed, kept`` for every row.

    ``kept`` is the remaining words joined by one space.  Texts are compared as
    they come, so a window goes wherever it starts, the first place included.
    Rows that repeat a text count as places of their own; null and empty texts
    have no words, and texts under 35 words lose none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    path = new_work_dir(spark, "phrases")
    phrases = F.arrow_udf(_phrases, "array<long>")("text")
    texts.select("key", phrases.alias("phrases")).filter(F.size("phrases") > 0).write.parquet(path)
    chosen = spark.read.parquet(path)

    copies = chosen.groupBy("key").agg(F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"))
    each = chosen.select("key", F.explode("phrases").alias("phrase"))
    recurring = each.groupBy("phrase").count().filter("count > 1").select("phrase")
    held = join_totals(each, recurring, "phrase").groupBy("key").agg(F.collect_set("phrase").alias("recurring"))

    path = new_work_dir(spark, "windows")
    (
        texts.select("key", "text")
        .join(held.join(copies, "key"), "key")
        .select("key", "copies", "recurring", "text")
        .mapInArrow(_shared_windows, "window long, key long, start int, copies int")
        .write.parquet(path)
    )
    windows = spark.read.parquet(path)
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("places")).filter("places > 1").select("window")
    starts = join_totals(windows.filter("copies = 1"), repeated, "window").groupBy("key").agg(F.collect_list("start").alias("starts"))
    result = F.arrow_udf(_without, "n_words long, n_removed long, kept string")("text", "starts", F.coalesce(F.col("copies") > 1, F.lit(False)))
    return (
        texts.join(copies.filter("copies > 1").join(starts, "key", "full"), "key", "left")
        .select("id", result.alias("r"))
        .select(F.col("id").alias(id_col), "r.*")
    )
