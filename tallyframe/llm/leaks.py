"""Benchmark questions that training documents repeat, also with other numbers, names or units.

Texts are turned into templates in which typed placeholders stand for numbers,
names and units.  A hash join finds documents and questions that share template
windows.  Each such pair is then aligned: the document leaks the question if it
holds most of its template and fills the slots consistently, always the same
value for the same value of the question.  Two values may get the same new one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.joins import written
from tallyframe.llm.words import SPACE, Words, strings

#: Words in a template window; a question with fewer words is one window.
WINDOW = 6
#: Share of a question's words that a document must hold in order.
HELD = 0.6

UNITS = [
    "mm", "cm", "m", "km", "inches", "feet", "yards", "miles", "mg", "g", "kg", "tons", "ounces", "pounds", "ml", "l", "litres", "liters",
    "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "degrees", "dollars", "cents", "euros", "mph", "km/h",
]
_NUMBER = re.compile(r"[0-9]+(?:[.,][0-9]+)*")
#: Marks after a word that are no part of its value.
_MARKS = b".,;:!?)\"'"
_UNIT = re.compile(rf"(<number>\s)(?:{'|'.join(map(re.escape, UNITS))})\b")
# Words that often begin a sentence and are no names.
OPENERS = [
    "A", "After", "All", "Also", "An", "And", "Another", "Are", "As", "At", "Because", "Before", "Both", "But", "By", "Can", "Did", "Do", "Does",
    "During", "Each", "Every", "Find", "First", "For", "From", "Given", "Has", "Have", "He", "Her", "Here", "His", "How", "However", "If", "In",
    "Is", "It", "Its", "Let", "Many", "My", "No", "Not", "Now", "Of", "On", "One", "Or", "Our", "She", "Since", "So", "Some", "Suppose", "That",
    "The", "Their", "Then", "There", "These", "They", "This", "Those", "To", "Two", "Was", "We", "Were", "What", "When", "Where", "Which", "While",
    "Who", "Whose", "Why", "Will", "With", "You", "Your",
]
_NAME = re.compile(rf"(?<![\w<])(?!(?:{'|'.join(OPENERS)})\b)[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+")


def template(text: str) -> str:
    """The text in lower case with placeholders for numbers, units after them, and capitalised words that may be names.

    It has as many words as the text.  A word's placeholder does not depend on
    where in a sentence it stands.
    """
    text = _NUMBER.sub("<number>", _NAME.sub("<name>", text))
    return (_UNIT.sub(r"\1<unit>", text) if "<number>" in text else text).lower()


def _windows(text: str, sizes: Iterable[int]) -> np.ndarray:
    """Hashes of all windows of some sizes: of the template, or of the text itself where more than half would be slots."""
    words, plain = Words(template(text)), None
    slots = np.cumsum(np.concatenate([[0], words.initials == ord("<")]))
    found = [np.zeros(0, dtype=np.uint64)]
    for size in sizes:
        hashes = words.hashes(size)
        mostly_slots = slots[size:][: len(hashes)] - slots[: len(hashes)] > size // 2
        if mostly_slots.any():
            plain = plain or Words(text)
            hashes = np.where(mostly_slots, plain.hashes(size), hashes)
        found.append(hashes)
    return np.concatenate(found)


def _lists(rows: Iterable[np.ndarray]) -> pa.Array:
    found, offsets = [np.zeros(0, dtype=np.uint64)], [0]
    for hashes in rows:
        found.append(np.unique(hashes))
        offsets.append(offsets[-1] + len(found[-1]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


def _question_windows(texts: pa.Array) -> pa.Array:
    return _lists(_windows(text, [min(WINDOW, len(text.encode().split()))] if text.strip(SPACE) else []) for text in strings(texts))


@lru_cache(maxsize=2)
def _document(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of a document's template and of the document."""
    return template(text).encode().split(), text.encode().split()


@lru_cache(maxsize=2)
def _document_windows(text: str, size: int) -> np.ndarray:
    return _windows(text, [size])


@lru_cache(maxsize=10_000)
def _question(text: str) -> tuple[list[bytes], list[bytes], dict[bytes, int], np.ndarray, np.ndarray]:
    """Words of a question's template and of the question, the places of each template word as bits, and its windows in order with their places."""
    words = template(text).encode().split()
    bits: dict[bytes, int] = {}
    for i, word in enumerate(words):
        bits[word] = bits.get(word, 0) | 1 << i
    windows = _windows(text, [min(WINDOW, len(words))]) if words else np.zeros(0, dtype=np.uint64)
    order = np.argsort(windows, kind="stable")
    return words, text.encode().split(), bits, windows[order], order


def _in_order(bits: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """How many of a question's words are in a list of words in order (the bit-parallel method of Hyyrö, 2004)."""
    every = (1 << size) - 1
    missing = every
    for word in words:
        both = missing & bits.get(word, 0)
        if both:
            missing = (missing + both | missing - both) & every
    return size - missing.bit_count()


def _paired(question: list[bytes], words: list[bytes]) -> list[tuple[int, int]]:
    """Places of most words that two lists have in order; among equal choices, the one with most pairs next to each other."""
    many = len(question) + 1
    best = np.zeros((len(question) + 1, len(words) + 1), dtype=int).tolist()
    ends = np.zeros((len(question) + 1, len(words) + 1), dtype=int).tolist()
    for i, word in enumerate(question, 1):
        for j, other in enumerate(words, 1):
            if word == other:
                before = ends[i - 1][j - 1]
                ends[i][j] = many + max(best[i - 1][j - 1], before + 1 if before else 0)
            best[i][j] = max(ends[i][j], best[i - 1][j], best[i][j - 1])
    pairs, i, j, adjacent = [], len(question), len(words), False
    while i and j:
        if adjacent or best[i][j] == ends[i][j] > 0:
            pairs.append((i - 1, j - 1))
            before = ends[i - 1][j - 1]
            adjacent = before > 0 and ends[i][j] == many + before + 1
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def _changed(pairs: list[tuple[int, int]], question: list[bytes], words: list[bytes], real_question: list[bytes], real: list[bytes]) -> tuple[bool, int]:
    """Whether each value of the question always has the same value in the document, and how many have another one.

    Of a name of several words, any may stand for it later.
    """
    values: dict[bytes, set[bytes]] = {}
    for i, j in pairs:
        if question[i][:1] == b"<":
            first, last = j, j + 1
            if words[j].startswith(b"<name>"):
                while first and words[first - 1] == b"<name>":
                    first -= 1
                while words[last - 1] == b"<name>" and last < len(words) and words[last].startswith(b"<name>"):
                    last += 1
            found = {word.rstrip(_MARKS) for word in real[first:last]}
            value = real_question[i].rstrip(_MARKS)
            values[value] = values.get(value, found) & found
    return all(values.values()), sum(value not in found for value, found in values.items())


def compare(document: str, question: str) -> tuple[float, bool, int]:
    """How much of a question's template a document holds in order, whether its slots are filled consistently, and how many
    values differ from the question's.

    Wherever the two share a window, the question is compared with the words
    around it, so added and missing words cost only themselves.
    """
    asked, real_question, bits, theirs, order = _question(question)
    words, real = _document(document)
    if not asked or not words:
        return 0.0, False, 0
    ours = _document_windows(document, min(WINDOW, len(asked)))
    first, last = np.searchsorted(theirs, ours), np.searchsorted(theirs, ours, side="right")
    hits = np.flatnonzero(last > first)
    shifts = Counter(at - int(own) for at in hits.tolist() for own in order[first[at] : last[at]])
    band = 2 + len(asked) // 4
    best, tried = (0.0, False, 0), set()
    for shift, _ in shifts.most_common():
        if not tried.isdisjoint(range(shift - band, shift + band + 1)):
            continue
        tried.add(shift)
        start, end = max(0, shift - band), max(0, shift + len(asked) + band)
        held = _in_order(bits, len(asked), words[start:end]) / len(asked)
        consistent, changed = False, 0
        if held >= HELD:
            pairs = _paired(asked, words[start:end])
            consistent, changed = _changed(pairs, asked, words[start:end], real_question, real[start:end])
        best = max(best, (held, consistent, changed), key=lambda c: (c[1], c[0], -c[2]))
    return best


def _compare(documents: pa.Array, questions: pa.Array) -> pa.Array:
    rows = [compare(d, q) for d, q in zip(strings(documents), strings(questions), strict=True)]
    kinds = (pa.float64(), pa.bool_(), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["held", "consistent", "changed_slots"]
    )


def _hashes(find, text: Column) -> Column:
    return F.explode(F.arrow_udf(find, "array<long>")(text))


def leaked_questions(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a question it leaks: ``id, item_id, held, changed_slots``.

    ``benchmark`` has columns ``item_id, text``.  Rows that repeat an id or a text
    are compared like any other.  Texts that are null, empty or share fewer than
    ``WINDOW`` words in a row with a question leak nothing, unless the question is
    shorter and they hold all of it.  Spark broadcasts the questions' windows if
    they are small and shuffles both sides if not.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    questions = benchmark.select("item_id", F.col("text").alias("question"), F.xxhash64("text").alias("question_key"))
    windows = questions.select("question_key", _hashes(_question_windows, F.col("question")).alias("window")).distinct()
    # Documents are cut into windows of only those sizes that questions have, of which there are at most WINDOW.
    n_words = F.regexp_count("question", F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = sorted(r.size for r in questions.select(F.least(n_words, F.lit(WINDOW)).alias("size")).distinct().collect() if r.size)

    def document_windows(texts: pa.Array) -> pa.Array:
        return _lists(_windows(text, sizes) for text in strings(texts))

    document_windows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    pairs = texts.select("key", _hashes(document_windows, F.col("text")).alias("window")).join(windows, "window")
    # Written first, a short list of candidates is broadcast, and the texts of all other documents stay where they are.
    pairs = written(pairs.groupBy("key").agg(F.collect_set("question_key").alias("question_keys")), "leak-candidates")
    return (
        texts.join(pairs, "key")
        .select("id", "text", F.explode("question_keys").alias("question_key"))
        .join(questions, "question_key")
        .select("id", "item_id", F.arrow_udf(_compare, "held double, consistent boolean, changed_slots int")("text", "question").alias("c"))
        .filter(f"c.held >= {HELD} and c.consistent")
        .select(F.col("id").alias(id_col), "item_id", "c.held", "c.changed_slots")
    )
