"""Tokenizing with a public vocabulary file, each distinct piece only once per task.

A text is cut before every space that a visible character follows.  Tokens of
the supported files never cross such a cut, so a text's tokens are those of
its pieces in order, and the pieces repeat so much that most are looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

_CUT = re.compile(r"(?= \S)")
_TWO_LINES = re.compile(r"(\S+)\n(\S[\s\S]*)")
_UNCUT_SPACE = re.compile(r" (?:\s|$)")
#: Distinct pieces remembered by a task; beyond that it starts afresh.
REMEMBERED = 500_000
#: Characters of the longest piece remembered; longer ones hardly ever come again.
REMEMBERED_CHARS = 100


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer kept at ``path``, a local file on every worker, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.lstrip or token.rstrip or token.single_word or re.search(r"\s", token.content):
            raise ValueError(f"{path}: the added token {token.content!r} takes in text around it")
    return tokenizer


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def byte_letters(text: str) -> str:
    """A text as byte-level vocabularies write it, a letter for each byte."""
    return text.encode().decode("latin-1").translate(_LETTERS)


#: A word of ASCII or Latin-1 letters, then marks that form a token run of their own.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:;=-@[-`{-~]*)")


#: Stands for the end of a word; it is no letter, so no word holds it.
_END = "\0"


@lru_cache(maxsize=4)
def _merger(path: str) -> Callable[[str], list[int]]:
    """Token ids of one word by the merges of the vocabulary at ``path``, several times as fast as its own library.

    The merges are ranked by token id, which must be the order they are applied in.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["content"] for token in content["added_tokens"]}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    merged = [model["vocab"][left + right] for left, right in pairs]
    if any(later <= earlier for earlier, later in zip(merged, merged[1:])):
        raise ValueError(f"{path}: token ids don't follow the order of merges")
    suffix, byte = model.get("end_of_word_suffix") or "", {chr(c): b for b, c in _LETTERS.items()}
    ranks = {}
    for token, rank in model["vocab"].items():
        if token not in added:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(byte[c] for c in token[: len(token) - ends * len(suffix)]) + ends * _END.encode()] = rank
    encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return (lambda word: encode(word + _END)) if suffix else encode


class _Known(dict):
    """Values by piece for pieces that all follow ``lead``: a space, or nothing."""

    def __init__(self, pieces: Pieces, lead: str):
        super().__init__()
        self._pieces, self._lead = pieces, lead

    def __missing__(self, piece: str) -> object:
        if len(self) >= REMEMBERED:
            self.clear()
        pieces, plain = self._pieces, _PLAIN.fullmatch(piece)
        if plain and not plain[2]:
            found = pieces.of_word(self._lead, piece)
        elif plain:
            found = self[plain[1]] + pieces.bare[plain[2]]
        elif lines := _TWO_LINES.fullmatch(piece):
            found = self[lines[1]] + pieces.bare["\n"] + pieces.bare[lines[2]]
        else:
            found = pieces.whole(self._lead + piece)
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = found
        return found


class Pieces:
    """What ``value`` makes of the token ids of each piece of a text.

    Values of neighbouring pieces are joined with ``+``.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        tokenizer = load(path)
        self._encode, self._merge, self._value = tokenizer.encode, _merger(path), value
        normal = tokenizer.normalizer.normalize_str(" A") if tokenizer.normalizer else " A"
        self._lower = normal.endswith("a")
        self._spaces = len(tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]) > 1
        #: Bytes of the longest token, or more.
        self.longest_token = max(map(len, tokenizer.get_vocab()))
        self.spaced, self.bare = _Known(self, " "), _Known(self, "")

    def whole(self, piece: str) -> object:
        """The value of a piece taken as it is, not remembered."""
        return self._value(self._encode(piece, add_special_tokens=False).ids)

    def of_word(self, lead: str, word: str) -> object:
        """The value of a word of plain letters after ``lead``."""
        return self._value(self._merge(lead * self._spaces + (word.lower() if self._lower else word)))

    def split(self, text: str) -> tuple[list[str], list]:
        """The pieces of a text, which joined give the text, and the value of each."""
        pieces = [p for p in _CUT.split(text) if p]
        return pieces, [self.spaced[p[1:]] if p[0] == " " else self.bare[p] for p in pieces]

    def values_of(self, text: str) -> list:
        """The value of each piece of a text, without making the pieces where a plain split does."""
        if _UNCUT_SPACE.search(text):
            return self.split(text)[1]
        first, *rest = text.split(" ")
        return [*([self.bare[first]] if first else []), *map(self.spaced.__getitem__, rest)]
