"""Repeated passages against a plain count of all windows."""

import collections
import random
import re

from tallyframe.llm.passages import without_repeated_passages


def _plain(texts, size=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = collections.Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    rows = []
    for doc, w in enumerate(words):
        gone = {i + j for i in range(len(w) - size + 1) if places[tuple(w[i : i + size])] > 1 for j in range(size)}
        rows.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return rows


def test_removed_words_equal_those_of_all_windows(texts):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiéustñ日本") for _ in range(rng.randint(1, 5)))
    prose = lambda n: [word() for _ in range(n)]
    shared = [prose(n) for n in (34, 35, 36, 60, 200)]
    rows = [None, "", " \n ", "again " * 34, "again " * 36, "x " * 300]
    for i in range(30):
        parts = [prose(rng.randint(0, 50))]
        for _ in range(i % 3):
            passage = rng.choice(shared)
            cut = rng.randint(0, 10)
            parts += [passage[cut:], prose(rng.randint(0, 9))]
        rows.append(rng.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    rows += [rows[8], rows[9], rows[9], " ".join(shared[4]).replace(" ", "  ")]
    got = sorted(map(tuple, without_repeated_passages(texts(*rows)).collect()))
    assert got == _plain(rows)
    assert without_repeated_passages(texts("a").limit(0)).count() == 0
