"""Licence notices at known places in made-up texts."""

from tallyframe.llm.licenses import LICENSES, Index, known_texts, license_spans, scan


def test_every_known_text_is_found_where_it_stands():
    index = Index(LICENSES)
    for name, text in LICENSES:
        (found,) = scan(f"Ännchen über\n\n{text} And so on.", index)
        assert found[0] == name and found[1] == 1
        assert f"Ännchen über\n\n{text}"[found[2] : found[3]] == text.rstrip(".")


def test_changed_words_lower_the_coverage(texts):
    mit = LICENSES[2][1]
    changed = mit.replace("free of charge", "at no charge").replace("merge, ", "")
    rows = [None, "", "a b", "The licence of the city was under review.", changed, "x " * 5 + "Licensed under\nCC BY-NC 4.0. Released under the MIT License."]
    got = license_spans(texts(*rows)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(4, "MIT"), (5, "CC-BY-NC-4.0"), (5, "MIT")]
    assert 0.9 < got[0].coverage < 1 and (got[0].start, got[0].end) == (0, len(changed))
    assert license_spans(texts("a").limit(0)).count() == 0


def test_every_one_of_many_notices_is_found():
    notice = "Licensed under the MIT License"
    text = f"Größe: {notice}. " * 3000
    assert [text[start:end] for _, _, start, end in scan(text, Index(LICENSES))] == [notice] * 3000


def test_texts_cut_off_at_an_edge_are_found():
    words, index = LICENSES[2][1].split(), Index(LICENSES)
    least = -(-3 * len(words) // 4) + 1
    for n in range(least, len(words)):
        for part in (" ".join(words[:n]).rstrip(","), " ".join(words[-n:]).lstrip('("')):
            ((name, coverage, start, end),) = scan(part, index)
            assert (name, start, end) == ("MIT", 0, len(part)) and coverage < 1


def test_whole_texts_are_found_to_their_end(texts):
    known = [(name, text.strip()) for name, text in known_texts()[len(LICENSES) :]]
    rows = license_spans(texts(*(f"Some words before.\n\n{text}\n\nAnd after." for _, text in known))).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license, r.coverage) for r in rows] == [(i, name, 1) for i, (name, _) in enumerate(known)]
    assert all(len(text) - 3 <= r.end - r.start <= len(text) for r, (_, text) in zip(rows, known, strict=True))


def test_notices_of_related_licences_are_told_apart():
    index = Index(known_texts())
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    for kind, name in [("General", "GPL-3.0"), ("Lesser General", "LGPL-3.0"), ("Affero General", "AGPL-3.0")]:
        assert [span[0] for span in scan(notice.format(f"{kind} Public License"), index)] == [name]
