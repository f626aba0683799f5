"""Exact token counts at every prefix of a text, from one pass over it.

The tokens of a word are those of some shorter start of it and one token more.
Which token may end a start depends only on the token before it, so the counts of
all starts follow one from another (``EveryPrefix``).  Kept in an array, they answer
how many tokens any prefix has and how much of a text fits a budget by a look
into it, and nothing is encoded again.

Vocabularies that rewrite a text before they encode it have no such array.  For
them ``PrefixTable`` keeps a running count for each piece of a text, and encodes
the start of a piece when asked about it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.tokens import Pieces, byte_letters, load
from tallyframe.llm.words import strings

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space of which the last character goes with what follows, unless the text ends there.
_RUN = re.compile(f"[{_WHITE}]{{2,}}(?=[^{_WHITE}])")
#: Endings that are words of their own only when whole.
_ENDINGS = ("'re", "'ve", "'ll")


@lru_cache(maxsize=2)
def _lengths(path: str) -> Pieces:
    return Pieces(path, len)


class _Neighbours(dict):
    """Whether two tokens, or one that begins a word (after -1), stay as they are when their text is encoded."""

    def __init__(self, path: str):
        super().__init__()
        model, vocabulary = load(path).model, load(path).get_vocab()
        self._encode, self._texts = model.tokenize, {token: text for text, token in vocabulary.items()} | {-1: ""}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        ids = [token.id for token in self._encode(self._texts[pair[0]] + self._texts[pair[1]])]
        found = self[pair] = ids == [token for token in pair if token >= 0]
        return found


class EveryPrefix(Pieces):
    """Token counts at every prefix of texts, for byte-level vocabularies that take texts as they are.

    What is remembered of a piece is by how much each of its characters changes
    the count, a signed byte each, so those of a text are those of its pieces in order.
    """

    def __init__(self, path: str):
        super().__init__(path, len)
        tokenizer = load(path)
        if tokenizer.normalizer or not self._spaces:
            raise ValueError(f"{path}: the vocabulary rewrites texts before it encodes them")
        added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self._split, self._fits, self._runs = tokenizer.pre_tokenizer.pre_tokenize_str, _Neighbours(path), {}
        self._tokens = ahocorasick.Automaton()
        for text, token in tokenizer.get_vocab().items():
            if text not in added:
                self._tokens.add_word(text, (token, len(text)))
        self._tokens.make_automaton()

    def _word(self, word: str) -> list[int]:
        """Tokens of each start of one word, the empty one first."""
        text = byte_letters(word)
        last, counts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (token, size) in self._tokens.iter(text):
            before = end + 1 - size
            if last[end + 1] < 0 and self._fits[last[before], token]:
                last[end + 1], counts[end + 1] = token, counts[before] + 1
        if word in _ENDINGS:
            counts[2] = 2
        if len(text) > len(word):
            return [counts[0], *(counts[at] for at in accumulate(len(c.encode()) for c in word))]
        return counts

    def _plain(self, text: str) -> list[int]:
        """Tokens of each start of a text without added tokens."""
        counts = [0]
        for _, (start, end) in self._split(text):
            before = counts[-1]
            counts += [before + count for count in self._word(text[start:end])[1:]]
        return counts

    def whole(self, piece: str) -> bytes:
        counts, start = [0], 0
        for token in self._added.finditer(piece):
            # Until its last character is there, an added token is text like any other.
            before = counts[-1]
            counts += [before + count for count in self._plain(piece[start : token.end() - 1])[1:]]
            counts.append(before + self._plain(piece[start : token.start()])[-1] + 1)
            start = token.end()
        before = counts[-1]
        counts += [before + count for count in self._plain(piece[start:])[1:]]
        return np.diff(counts).astype(np.int8).tobytes()

    def of_word(self, lead: str, word: str) -> bytes:
        counts = self._word(lead + word)
        return bytes([after - before & 255 for before, after in zip(counts, counts[1:])])

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2 ... characters of a text, up to all of them."""
        counts = np.zeros(len(text) + 1, dtype=np.int32)
        np.cumsum(np.frombuffer(b"".join(self.values_of(text)), dtype=np.int8), out=counts[1:])
        for run in _RUN.finditer(text):
            white = run[0]
            if white not in self._runs:
                self._runs[white] = self._word(white)[-1]
            counts[run.end()] = counts[run.start()] + self._runs[white]
        return counts


@lru_cache(maxsize=2)
def _every_prefix(path: str) -> EveryPrefix:
    return EveryPrefix(path)


class PrefixTable:
    """Running token counts of one text at the end of each of its pieces."""

    def __init__(self, text: str, path: str):
        self._lengths = _lengths(path)
        self.pieces, counts = self._lengths.split(text)
        self.ends = np.cumsum([0, *map(len, self.pieces)])
        self.counts = np.cumsum([0, *counts])

    def _within(self, piece: int, chars: int) -> int:
        """Tokens up to ``chars`` characters into a piece."""
        start = self.pieces[piece][:chars]
        if start == " " and piece and self.pieces[piece - 1][-1:].isspace():
            # A space that ends the prefix belongs to the white space before it.
            return int(self.counts[piece - 1]) + self._lengths.whole(self.pieces[piece - 1] + start)
        return int(self.counts[piece]) + self._lengths.whole(start)

    def tokens(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        piece = int(np.searchsorted(self.ends, chars, side="right")) - 1
        if piece >= len(self.pieces) or chars == self.ends[piece]:
            return int(self.counts[piece])
        return self._within(piece, chars - int(self.ends[piece]))

    def longest(self, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        piece = int(np.searchsorted(self.counts, budget, side="right")) - 1
        if piece >= len(self.pieces):
            return int(self.ends[-1])
        return int(self.ends[piece]) + self._longest_within(piece, budget)

    def _longest_within(self, piece: int, budget: int) -> int:
        """Characters of a piece that still fit, where the whole piece does not.

        A prefix has one token more than one that is at most a token's length
        shorter.  So when all prefixes over such a length exceed the budget, all
        longer ones do, and the search need not go on to the end of a long piece.
        """
        text = self.pieces[piece]
        over = 1
        while over < len(text) and self._within(piece, over) <= budget:
            over *= 2
        fits, over = over // 2, min(over, len(text))
        while over - fits > 1:
            middle = (fits + over) // 2
            if self._within(piece, middle) <= budget:
                fits = middle
            else:
                over = middle
        beyond, at = 0, over
        while at < len(text) and beyond <= self._lengths.longest_token:
            beyond += len(text[at - 1].encode())
            if self._within(piece, at) <= budget:
                fits, beyond = at, 0
            at += 1
        return fits


def prefix_table(text: Column | str, path: str) -> Column:
    """Struct of arrays ``ends`` and ``tokens``: characters and tokens up to the end of each piece of a text.

    ``path`` is a vocabulary file that every worker has.  A null text has no pieces.
    """

    @F.arrow_udf("ends array<int>, tokens array<int>")
    def table(texts: pa.Array) -> pa.Array:
        made = [PrefixTable(text, path) for text in strings(texts)]
        return pa.array(
            [{"ends": t.ends[1:], "tokens": t.counts[1:]} for t in made],
            pa.struct([("ends", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]),
        )

    return table(text)


def prefix_counts(text: Column | str, path: str) -> Column:
    """Array of the tokens of a text's first 0, 1, 2 ... characters, up to all of them.

    ``path`` is a byte-level vocabulary file that every worker has.  A null or
    empty text has only the count of its empty prefix, 0.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        known = _every_prefix(path)
        found = [known.counts(text) for text in strings(texts)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *found])))

    return count(text)


def token_counts(text: Column | str, path: str, budget: int) -> Column:
    """Struct of a text's UTF-8 bytes, its tokens, and the characters of its longest prefix within ``budget`` tokens.

    ``path`` is a byte-level vocabulary file that every worker has.  Tokens are
    counted without begin, end or padding tokens.  A null counts as an empty
    text, which has none.
    """

    @F.arrow_udf("n_bytes long, n_tokens long, fit_chars long")
    def count(texts: pa.Array) -> pa.Array:
        known, rows = _every_prefix(path), []
        for text in strings(texts):
            counts = known.counts(text)
            rows.append((len(text.encode()), counts[-1], np.flatnonzero(counts <= budget)[-1]))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays(
            [pa.array(columns[:, i]) for i in range(3)], names=["n_bytes", "n_tokens", "fit_chars"]
        )

    return count(text)
