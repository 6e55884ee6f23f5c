"""Spans by format against a plain search, and spans found through wording."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from altcredit.llm import personal_data
from altcredit.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def _spans(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_known_formats_match_a_plain_search(table):
    # Addresses and numbers made up for this test.
    parts = ["a@b.c", "@", ".", "x.y+z@mail-1.example.org", " ", " ", "é😀", "10.0.0.1", "300.1.2.3", "000.001.2.255", "1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (212) 555-0100", "+44", "-", "(", ")", "_", "%", "\n", "+", "7" * 25, "a@b", "word"]
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(1500)]
    rows += [(5000, None), (5001, ""), (5004, "x@y.zz " * 2000)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.known] for r in find_personal_data(table(rows)).collect()}
    for doc_id, text in rows:
        assert found[doc_id] == _spans(text), text[:200]


def test_long_runs_take_linear_time(table):
    rows = [(1, "1" * 300_000), (2, "a" * 300_000 + "@b.cc"), (3, "a" * 300_000), (4, "+" + "1" * 300_000)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.known] for r in find_personal_data(table(rows)).collect()}
    assert found == {1: [], 2: [("email", 0, 300_005)], 3: [], 4: []}


def test_wording_marks_values_that_no_format_covers(table):
    # Numbers made up for this test.
    seeds = [(i, f"Please call me at +1 (212) 555-{1000 + i} today") for i in range(20)]
    others = [(100, "Or call me at 212-555-0199, thanks"), (101, "The parts list has 212-555-0199 pieces"), (102, "call me at noon"),
              (103, "we saw 1234567 birds")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.discovered] for r in find_personal_data(table(seeds + others)).collect()}
    assert found[100] == [("phone", 14, 26)]
    assert not any(v for k, v in found.items() if k != 100)


def test_a_label_of_one_word_marks_values(table):
    # Names and numbers made up for this test.
    seeds = [(i, f"Name{i} Phone: +1 (212) 555-{1000 + i} today") for i in range(20)]
    others = [(100, "Jones Phone: 212-555-0199, thanks"), (101, "Phone: 212-555-0198"), (102, "Jones Parts: 212-555-0199"), (103, "212-555-0199")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.discovered] for r in find_personal_data(table(seeds + others)).collect()}
    assert {k: v for k, v in found.items() if v} == {100: [("phone", 13, 25)], 101: [("phone", 7, 19)]}


def test_a_common_word_is_no_label(table):
    # Numbers made up for this test.
    seeds = [(i, f"The end{i} of the +1 (212) 555-{1000 + i} and the rest of the day") for i in range(20)]
    found = find_personal_data(table([*seeds, (100, "All the 212-555-0199 parts")])).collect()
    assert not any(r.discovered for r in found)


def test_odd_tables(table, monkeypatch):
    assert find_personal_data(table([])).count() == 0
    rows = [(1, "a@b.cc"), (1, "10.0.0.1"), (None, "a@b.cc")]
    assert sorted(s.kind for r in find_personal_data(table(rows)).collect() for s in r.known) == ["email", "email", "ip"]
    monkeypatch.setattr(personal_data, "read_documents", lambda spark, folder: table([(1, "é a@b.cc 10.0.0.1"), (2, None)]))
    full, empty = sorted(personal_data.personal_data(None, "").collect())
    assert (full.n_email, full.n_ip, full.n_card, full.n_phone) == (1, 1, 0, 0)
    assert full.spans == "email:2:8,ip:9:17" and full.base_sha256 == hashlib.sha256(full.spans.encode()).hexdigest()
    assert empty.spans == "" and empty.base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("kind", PATTERNS)
def test_every_kind_has_a_cue(kind):
    assert kind in personal_data.CUES and personal_data.FORM_OF_KIND[kind] in personal_data.CUES
