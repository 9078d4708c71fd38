"""Transformed texts hold what the rules say, and every original comes back."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from cardiolake.llm import infilling as I

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXT = st.text(alphabet="ab é  \x1c\x85 \t\n\x0b<PSM>")


def transformed(key, text):
    """Units, form, part lengths and output of one text, put together from a list of all its units."""
    units = UNIT.findall(text)
    digest = sha256(f"42:{key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, first), (first, second), (second, None)))
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(TEXT, st.integers(0, 12))
def test_units(text, k):
    units, content = UNIT.findall(text), text.encode()
    assert I.count_units(content) == len(units)
    assert content[:I.units_end(content, k)] == "".join(units[:k]).encode()
    assert list(I.pieces(content, k + 1)) == ["".join(units[i:i + k + 1]).encode() for i in range(0, len(units), k + 1)]


@given(TEXT, st.integers(0, 30))
def test_round_trip_of_one_text(text, key):
    _, form, _, _, output = transformed(key, text)
    assert I.restore(output, form) == text


def test_all_rows(spark):
    rows = [(i, f" Some naïve text,\n with {i} words   and more {'  ' * (i % 3)}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t "), (103, "a <P> b"), (104, "<"), (None, "no key"), (None, "no key"), rows[1], rows[1],
             *[(i, "word é " * 20_000) for i in range(200, 206)]]
    docs = spark.createDataFrame([(*r, 1, "f") for r in rows], "doc_id bigint, text string, n int, form string")
    out = I.fill_in_middle(docs).collect()

    def expected(key, text):
        n, form, prefix, middle, output = transformed(key, text or "")
        return key or -1, n, form, prefix or 0, middle or 0, *(sha256(t.encode()).hexdigest() for t in (output, text or ""))

    found = [(r[0] or -1, r[1], r[2], r[3] or 0, r[4] or 0, r[5], r[6]) for r in out]
    assert sorted(found) == sorted(expected(*r) for r in rows)
    assert {r["form"] for r in out} == {"plain", "spm", "psm"}
    assert I.fill_in_middle(docs.limit(0)).count() == 0
