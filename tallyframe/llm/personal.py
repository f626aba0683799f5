"""Personal data found by expanding from anchors.

An Aho-Corasick automaton passes over a text once and stops at at-signs, URL
schemes and words that announce an identifier.  Small parsers expand each stop
to the address or identifier around it and check it.  Digit runs hold IP
addresses, card and phone numbers; where two of them stand side by side and run
together, the parsers also take the run apart.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.words import strings

KINDS = ["email", "ip", "card", "phone", "account", "url"]
#: Words that announce an account number, an identity document or an access key.
CUES = ["account", "acct", "iban", "passport", "ssn", "social security", "token", "password", "secret", "api key", "api_key", "apikey", "access key"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Parts of a digit run in which several numbers stand side by side.
_CARD_IN_RUN = re.compile(r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_PHONE_IN_RUN = re.compile(r"\+(?:1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[2-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{2,5}\)?){2,4})(?![0-9])")
_AFTER_CUE = re.compile(r"""(?:\s+(?:number|no|id|key|is)\b)?[\s:=#."']{1,5}(?=[A-Za-z0-9])""", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?")
_IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*(?: [0-9]{4}\b)*")
_USER_URL = re.compile(r"://[^\s/@:?#]+(?::[^\s/@?#]*)?@[^\s/?#]+")
_SCHEME_END = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,19}\Z")

Span = tuple[int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("://", "url"), *((cue, "account") for cue in CUES)]:
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _email(text: str, at: int, after: int) -> Span | None:
    """The address around the at-sign, starting no earlier than ``after``."""
    domain = _DOMAIN.match(text, at + 1)
    start = at
    while domain and start > after and text[start - 1] in _LOCAL:
        start -= 1
    return (start, domain.end()) if domain and start < at else None


def _valid_iban(value: str) -> bool:
    """Whether the check digits of a bank account number fit."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _account(text: str, end: int) -> Span | None:
    """The identifier announced by a cue that ends before ``end``: an IBAN as far as its check digits fit, or one with five digits."""
    start = _AFTER_CUE.match(text, end)
    if not start:
        return None
    if iban := _IBAN.match(text, start.end()):
        # Capitals or digits that follow may look like one more group.
        ends = [iban.end(), *(iban.start() + m.start() for m in reversed(list(re.finditer(" ", iban[0]))))]
        for last in ends:
            if last - iban.start() >= 15 and _valid_iban(text[iban.start() : last]):
                return iban.start(), last
    value = _IDENTIFIER.match(text, start.end())
    return value.span() if len(_digits(value[0])) >= 5 and len(value[0]) >= 8 else None


def _url(text: str, at: int) -> Span | None:
    """The start of a URL that names a user, from its scheme to its host."""
    rest, scheme = _USER_URL.match(text, at), _SCHEME_END.search(text[max(0, at - 20) : at])
    return (at - len(scheme[0]), rest.end()) if rest and scheme else None


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of email addresses, IP addresses, card and phone numbers, each leftmost and without overlap in its kind."""
    return _find(text)[0]


def _find(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    base: dict[str, list[Span]] = {kind: [] for kind in KINDS[:4]}
    more: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    after = 0
    lower = text.lower()
    # Few letters change their length in lower case; only a text with one is searched letter by letter.
    for last, kind in _anchors().iter(lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)):
        if kind == "email":
            if span := _email(text, last, after):
                base["email"].append(span)
                after = span[1]
        elif span := _url(text, last - 2) if kind == "url" else _account(text, last + 1):
            if not more[kind] or span[0] >= more[kind][-1][1]:
                more[kind].append(span)
    for run in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in run[0].split(".")):
            base["ip"].append(run.span())
    for run in _CARD.finditer(text):
        if run.end() - run.start() < 16:
            continue
        digits = _digits(run[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            base["card"].append(run.span())
        else:
            parts = _CARD_IN_RUN.finditer(text, *run.span())
            more["card"] += [part.span() for part in parts if _luhn(_digits(part[0]))]
    for run in _PHONE.finditer(text):
        if 8 <= len(_digits(run[0])) <= 15:
            base["phone"].append(run.span())
        elif (part := _PHONE_IN_RUN.match(text, run.start())) and 8 <= len(_digits(part[0])) <= 15:
            more["phone"].append(part.span())
    return base, more


def spans(text: str) -> list[tuple[str, int, int]]:
    """All personal data of a text as (kind, start, end) in characters, by kind and start."""
    base, more = _find(text)
    return [(kind, *span) for kind in KINDS for span in sorted(base.get(kind, []) + more[kind])]


def mask(text: str) -> str:
    """The text with each found span replaced by its kind in angle brackets; spans that overlap become one."""
    out, done = [], 0
    for start, end, kind in sorted((start, -end, kind) for kind, start, end in spans(text)):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, -end)
    return "".join([*out, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(texts: pa.Array) -> pa.Array:
    bases, founds = [], []
    for text in strings(texts):
        base, more = _find(text)
        bases.append([{"kind": k, "start": s, "end": e} for k in KINDS[:4] for s, e in base[k]])
        founds.append([{"kind": k, "start": s, "end": e} for k in KINDS for s, e in sorted(base.get(k, []) + more[k])])
    return pa.StructArray.from_arrays([pa.array(bases, _SPANS), pa.array(founds, _SPANS)], names=["base", "found"])


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([mask(text) for text in strings(texts)], pa.string())


def personal_data(text: Column | str) -> Column:
    """Struct of two arrays of (kind, start, end): ``base``, and ``found`` with those the parsers add.  A null has none."""
    spans_type = "array<struct<kind string, start int, end int>>"
    return F.arrow_udf(_scan, f"base {spans_type}, found {spans_type}")(text)


def without_personal_data(text: Column | str) -> Column:
    """The text with personal data replaced by its kind; a null stays null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), F.arrow_udf(_masked, "string")(column))
