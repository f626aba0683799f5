"""Token counts, personal data, quality rules and packing against plain versions of the same rules."""

import collections
import re
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tallyframe.llm.licenses import known_texts
from tallyframe.llm.packing import pack, plan
from tallyframe.llm.personal import mask, personal_data, spans, without_personal_data
from tallyframe.llm.prefixes import EveryPrefix, PrefixTable, prefix_counts, prefix_table, token_counts
from tallyframe.llm.quality import LEVEL, measure, quality
from tallyframe.llm.tokens import tokenizer_path

# All names, numbers and keys here are made up for the tests.
ODD = [
    "", " ", "a", "a  b", " a \n\n b\tc ", "don't 's it'll", "x<|endoftext|>y <|ENDOFTEXT|>", "\x1c x \x85 z \xa0 w", "日本 語  🙂 ́e",
    "Write to ann.b+c@mail.example.com, not a@b or a@b@c.de@f.gh", "Card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "+1 (555) 010-9999 4111111111111111", "+1 (555) 010-9999 10.0.0.255", "10.0.0.256 1.2.3.4.5 +49 30 1234567", "word " * 300,
]
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_prefix_counts_equal_encoding_each_prefix(name):
    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    for text in ODD[:-1] + ["Gärten, Flüsse.\nUnd   mehr\n\n Übermut! l'été d'Anne"]:
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        table = PrefixTable(text, path)
        assert [table.tokens(n) for n in range(len(text) + 1)] == want
        for budget in (0, 1, 4, 9):
            assert table.longest(budget) == max(n for n, count in enumerate(want) if count <= budget)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_longest_prefix_of_text_without_spaces(name):
    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    for letters in ("的一是不了人我在有他。，", "ab", "=-", "aeinrst0123", "é🙂x"):
        text = "".join(rng.choice(list(letters), 400))
        counts = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        for budget in (1, 7, 60, 150):
            assert PrefixTable(text, path).longest(budget) == max(n for n, count in enumerate(counts) if count <= budget)
    assert 1000 < PrefixTable("a" * 1_000_000, path).longest(1000) < 100_000


def test_every_prefix_is_counted_without_encoding_it():
    path = tokenizer_path(TOKENIZERS[0])
    library, known = Tokenizer.from_file(path), EveryPrefix(path)
    rng = np.random.default_rng(6)
    parts = ["the", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", "\u3000", "don't", "we'll", "'re", "'", "'l", "ve", "<|endoftext|>", "<|endof",
             "é", "e\u0301", "日本", "🙂", "123", "!!", "======", "Über", ".", "internationalization"]
    for _ in range(1500):
        text = "".join(rng.choice(parts, rng.integers(0, 14)))
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert known.counts(text).tolist() == want, text
    assert known.counts("a" * 1_000_000)[-1] == len(library.encode("a" * 1_000_000).ids)
    with pytest.raises(ValueError, match="rewrites"):
        EveryPrefix(tokenizer_path(TOKENIZERS[1]))


def test_stored_counts_answer_for_any_prefix(texts):
    path = tokenizer_path(TOKENIZERS[0])
    library = Tokenizer.from_file(path)
    stored = texts(*ODD, None).select("text", prefix_counts("text", path).alias("counts"))
    cut = stored.selectExpr("substring(text, 1, 7) AS start", "element_at(counts, least(8, size(counts))) AS tokens", "counts[0] AS none")
    for row in cut.collect():
        assert row.none == 0
        assert row.start is None or row.tokens == len(library.encode(row.start, add_special_tokens=False).ids)


def test_token_counts_of_a_table(texts):
    path = tokenizer_path(TOKENIZERS[0])
    library = Tokenizer.from_file(path)
    docs = texts(*ODD, None)
    got = {r.doc_id: r.t for r in docs.select("doc_id", token_counts("text", path, 5).alias("t")).collect()}
    for i, text in enumerate([*ODD, ""]):
        assert (got[i].n_bytes, got[i].n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    stored = docs.select(prefix_table("text", path).alias("t")).collect()
    assert [r.t.ends[-1] if r.t.ends else 0 for r in stored] == [len(t) for t in [*ODD, ""]]
    assert docs.limit(0).select(token_counts("text", path, 5)).count() == 0


def _plain_spans(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"[^0-9]", "", m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_holds_every_plain_match_and_takes_runs_apart(texts):
    docs = texts(*ODD, None)
    for i, row in enumerate(docs.orderBy("doc_id").select(personal_data("text").alias("p")).collect()):
        assert [tuple(s) for s in row.p.base] == _plain_spans([*ODD, ""][i])
        assert set(row.p.base) <= set(row.p.found)
    both = "+1 (555) 010-9999 4111111111111111"
    assert spans(both) == [("card", 18, 34), ("phone", 0, 17)]
    assert mask('token = "04dbebab91ab85687d33", ftp://ann:pw@host.example/x') == 'token = "<account>", <url>/x'
    assert spans("The token was lost. My account is old, 12 years. password: none") == []
    masked = [r[0] for r in docs.orderBy("doc_id").select(without_personal_data("text")).collect()]
    assert masked[-1] is None and masked[9] == "Write to <email>, not a@b or <email><email>".replace("<email><email>", mask("a@b@c.de@f.gh"))


@pytest.mark.parametrize("text, masked", [
    ("account number 12345678 with some more text here", "account number <account> with some more text here"),
    ("IBAN DE89 3704 0044 0532 0130 00 is mine", "IBAN <account> is mine"),
    ("iban: GB82WEST12345698765432 AND 2024", "iban: <account> AND 2024"),
    ("IBAN DE89 3704 0044 0532 0130 01, mistyped", "IBAN <account> 01, mistyped"),
    ("Social Security number 123-45-6789", "Social Security number <account>"),
    ("API Key: 9f8e7d6c5b4a, Api Key: 1a2b3c4d5e", "API Key: <account>, Api Key: <account>"),
    ("İİİ account 1234 5678 9012 and 1234", "İİİ account <account> and 1234"),
])
def test_identifiers_are_taken_whole_and_no_further(text, masked):
    assert mask(text) == masked


def test_long_texts_are_searched_in_proportion():
    assert len(spans("a@b.cc account 12345678 " * 50_000)) == 100_000
    assert spans("account " * 200_000) == [] and spans("a" * 1_000_000 + "@") == []


def test_quality_counts_and_verdicts(texts):
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("aeioutnrsldm"), rng.integers(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choice(vocabulary, 900))
    noise = "".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 6000))
    noise = " ".join(noise[i : i + 40] for i in range(0, 6000, 40))
    texts_ = [*ODD, None, prose, noise, "a b\n\na b\n \t\na b \n# $", prose + "\n" + prose]
    rows = [r.q for r in texts(*texts_).orderBy("doc_id").select(quality("text").alias("q")).collect()]
    for text, row in zip(texts_, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[:5] == want
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    kept = [r.kept for r in rows]
    assert kept[-4] and not kept[-3] and not kept[-1]


def test_every_text_is_packed_whole(texts):
    path, size = tokenizer_path(TOKENIZERS[1]), 64
    library = Tokenizer.from_file(path)
    docs = [*ODD, None, *("word " * n for n in range(1, 140, 3)), "same text"]
    rows = pack(texts(*docs).union(texts(*docs).filter("doc_id = 0")), path, size).collect()
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert len(pieces) == -(-len(ids) // size) * (2 if i == 0 else 1)
        for r in pieces:
            part = ids[r.start : r.start + r.length]
            assert (r.start, r.length) == (r.piece * size, min(size, len(ids) - r.start))
            assert r.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) + 1
    assert pack(texts(*docs).limit(0), path, size).count() == 0


def test_plan_holds_each_length_as_often_as_asked():
    rng = np.random.default_rng(2)
    for counts in (rng.integers(0, 50, 257), np.eye(1, 257, 200, dtype=int)[0] * 7, np.zeros(257, dtype=int)):
        counts[0] = 0
        held = np.zeros(257, dtype=int)
        for repeats, lengths in plan(counts, 256):
            assert sum(lengths) <= 256
            np.add.at(held, list(lengths), repeats)
        assert (held == counts).all()


def test_measure_is_defined_for_long_text():
    assert measure("ab " * 400_000, __import__("zstandard").ZstdCompressor())[0] == 400_000


@pytest.mark.parametrize("first", ["a", "α", "а", "अ", "ก"])
def test_clean_prose_is_kept_in_any_alphabet_and_repetition_is_not(first):
    # English prose with each letter replaced by one of another alphabet, as a stand-in for prose in it.
    letters = {ord("a") + i: chr(ord(first) + i) for i in range(25)}
    prose = " ".join(dict(known_texts())["MPL-2.0"].lower().split()).translate(letters)
    packer = zstandard.ZstdCompressor(level=LEVEL)
    for size in (400, 1100, 3000):
        starts = range(0, len(prose) - size, size)
        assert all(measure(prose[i : i + size], packer)[6] for i in starts)
        assert not any(measure((prose[i : i + size // 12] + " ") * 12, packer)[6] for i in starts)
