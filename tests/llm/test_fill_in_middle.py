"""Cut points against slicing, and rearranged texts against a plain version and their round trip."""

import hashlib
import random
import re

import pytest

from roadlens.llm import jobs
from roadlens.llm.cut_points import WORDS, CutPoints, _Bitmap, _Offsets, _Runs
from roadlens.llm.fill_in_middle import fill_in_middle

# All texts here are made up for the tests.
TEXTS = [None, "", "a", "é", "one two", "has <S> inside", "<P", "P>", "ends with <", "\n\n", "日本語 text", "a\x00b",
         "x" * 65_535, "x" * 65_536, "é" * 70_000, "ab é" * 50_000, "🙂" * 20_000 + "tail"]


def brute(doc_id, text):
    """Form, cuts and output by slicing a Python string."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    text = text or ""
    n = len(text)
    if text == "" or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_every_cut_point_equals_slicing(text):
    cuts = CutPoints(text.encode())
    assert cuts.units == len(text)
    ranks = range(len(text) + 1) if len(text) < 100 else random.Random(1).sample(range(len(text) + 1), 200)
    assert all(cuts.select(k) == len(text[:k].encode()) for k in [*ranks, len(text)])


def test_word_cut_points():
    text = "  one two\n\nthree é" + " word" * 30_000
    starts = [0] + [m.start() for m in re.finditer(rb"[^ \t-\r]+", text.encode())] + [len(text.encode())]
    cuts = CutPoints(text.encode(), WORDS)
    assert [cuts.select(k) for k in range(cuts.units + 1)] == starts
    assert CutPoints(b"", WORDS).units == 0


def test_containers_take_their_smallest_form():
    def forms(text, *unit):
        return {type(c) for c in CutPoints(text.encode(), *unit).containers}
    assert forms("plain " * 30_000) == {_Runs}
    assert forms("long-word " * 13_000, WORDS) == {_Bitmap} and forms("a" * 60_000 + " b", WORDS) <= {_Runs, _Offsets}
    assert forms("éa" * 40_000) == {_Bitmap} and forms("several-words " * 200, WORDS) == {_Offsets}


def test_rearranged_texts_equal_slicing_and_restore(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)] if i < 60 else f"text {i} mit Umläuten äöü", i, "n") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, form string")
    found = {r.doc_id: r for r in fill_in_middle(docs).collect()}
    for i, text, *_ in rows:
        r = found[i]
        assert (r.n, r.form, r.prefix_units, r.middle_units, r.output) == brute(i, text)
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.document_middles(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(found[r.doc_id].output.encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
