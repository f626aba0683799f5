"""Links and groups of similar documents against all pairs compared one by one."""

import random
import re

from tallyframe.llm import similar
from tallyframe.llm.components import components
from tallyframe.llm.similar import similar_documents
from tallyframe.llm.words import Words


def _plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "a b c d e", "A b\tc d  e", "a b c d e f"]
    for size in (12, 40, 90, 400, 700):
        for _ in range(4):
            original = [word() for _ in range(size)]
            texts.append(" ".join(original))
            for edits in (1, size // 60, size // 25, size // 12):
                copy = list(original)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
        texts += [" ".join(passage + [word() for _ in range(size)]) for _ in range(5)]
    return texts + texts[20:24]


def test_groups_equal_those_of_all_pairs(texts):
    rows = _texts()
    assert sorted(map(tuple, similar_documents(texts(*rows)).collect())) == _plain_groups(rows)


def test_whole_sets_can_be_taken_in_place_of_samples(texts):
    rows = _texts()
    described = texts(*rows).select(similar._described("text", None).alias("s")).select("s.n_shingles", "s.samples")
    for row in described.filter("n_shingles > 0").collect():
        assert [(s.level, len(s.tokens)) for s in row.samples] == [(0, row.n_shingles)]
    assert sorted(map(tuple, similar_documents(texts(*rows), sample=None).collect())) == _plain_groups(rows)


def test_links_hold_wherever_two_texts_differ(texts):
    # Every difference falls on the shingles with the least hashes, those that are looked at first.
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(7)) for _ in range(2000)]
    edited = list(words)
    for place in Words(" ".join(words)).hashes(5).argsort()[:38]:
        edited[place + 2] = f"new{place}"
    rows = [" ".join(words), " ".join(edited)]
    assert _plain_groups(rows)[1][2] == 0
    assert sorted(map(tuple, similar_documents(texts(*rows)).collect())) == _plain_groups(rows)


def test_large_blocks_are_compared_half_by_half(texts, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 300)
    rows = _texts()[60:100]
    assert sorted(map(tuple, similar_documents(texts(*rows)).collect())) == _plain_groups(rows)


def _mixed_passages(count):
    """Texts of four passages each, taken from a pool in which every passage is in about three texts, and some copies."""
    rng = random.Random(count)
    passages = [" ".join("".join(rng.choice("aeioustrnl") for _ in range(5)) for _ in range(12)) for _ in range(count * 4 // 3)]
    rows = [" ".join(rng.sample(passages, 4)) for _ in range(count)]
    return rows + [f"{row} and more" for row in rows[::20]]


def test_chains_of_shared_passages_fall_apart(texts, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 1500)
    rows, found = _mixed_passages(300), []
    make = similar.blocks
    monkeypatch.setattr(similar, "blocks", lambda *args: found.append(make(*args)) or found[-1])
    assert sorted(map(tuple, similar_documents(texts(*rows)).collect())) == _plain_groups(rows)
    largest = {}
    for count in (300, 900):
        similar_documents(texts(*_mixed_passages(count)))
        largest[count] = found[-1].groupBy("block").count().agg({"count": "max"}).first()[0]
    assert largest[900] <= largest[300] + 5 < 20


def test_repeated_and_missing_ids(spark, texts):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x"), (7, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(rows).collect()), key=str)
    assert got == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 1, None), (7, 0, 7)], key=str)
    assert similar_documents(texts("a").limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
