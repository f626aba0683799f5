"""Importance resampling against a plain version that sorts all documents."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tallyframe.llm import resampling
from tallyframe.llm.resampling import cutoff, resample

VOCABULARY = "the of Fox it's dog 3 12 Straße naïve x-ray tax rate 日本 a_b".split()


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, size, longest, least):
    buckets = lambda texts: np.bincount([zlib.crc32(f.encode()) % size for t in texts for f in features(t, longest)[1]], minlength=size)
    s, t = buckets([text for _, text in docs]), buckets(target)
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.sum() + size) / ((s[b] + 1.0) * (t.sum() + size)))) for b in range(size)]
    rows = []
    for doc, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % size] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 37), (1, 0), (1, 100)])
def test_draws_what_sorting_all_scores_would(spark, longest, percent):
    rng = np.random.default_rng(8)
    docs = [(i, " ".join(rng.choice(VOCABULARY, rng.integers(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "-- !?"), (None, "tax " * 40)]
    target = ["The tax RATE, the rate", None, "tax of 日本"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS n_words", "'x' AS id").repartition(7)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent, 500, longest)
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(docs, target, percent, 500, longest, 20), key=key)


def test_rows_that_repeat_and_tables_without_rows(spark):
    text = "the quick brown fox " * 5
    same = spark.createDataFrame([(1, text)] * 30, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sorted(r.rank or 0 for r in resample(same, none).collect()) == [0] * 27 + [1, 2, 3]
    assert resample(none, same).collect() == []


def test_cutoff_is_the_pair_at_that_place(spark):
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in zip(rng.integers(-5, 5, 500), rng.integers(0, 60, 500))] + [(-3, 7)] * 40
    table = spark.createDataFrame(pairs, "loss long, key long").repartition(5)
    for count in (1, 2, 133, 270, 539, 540):
        assert cutoff(table, count) == sorted(pairs)[count - 1]
    assert cutoff(table, 0) is None
    with pytest.raises(ValueError):
        cutoff(table, 541)


def test_forgetting_features_changes_nothing(monkeypatch):
    text = " ".join(VOCABULARY * 3)
    want = resampling.featurizer(100, 2)(text)
    monkeypatch.setattr(resampling, "REMEMBERED", 3)
    assert resampling.featurizer(100, 2)(text) == want
