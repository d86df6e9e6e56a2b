"""Rearranged texts against a plain string version, and their exact restoration."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from stratus.llm import infilling

TEXTS = [None, "", "\n", "one line", "a\nb\n", "é\n\n👍 x\r\nlast", "has <P> inside\nb", "\n\n\n", "x" * 40 + "\n" + "ü" * 50]
SCHEMA = "doc_id long, text string, output string, form string"


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text, text
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_equals_plain_version(spark):
    rows = [(i, text, "x", "y") for i in range(20) for text in TEXTS] + [(None, "a\nb\nc", "x", "y"), (0, "one line", "x", "y")]
    done = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(row[0], *plain_version(*row[:2])) for row in rows]
    assert sorted(map(tuple, done), key=str) == sorted(expected, key=str)
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_share_of_rearranged_texts(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    assert infilling.fill_in_middle(docs, share=0).where("form <> 'plain'").count() == 0
    assert 140 < infilling.fill_in_middle(docs, share=50).where("form = 'plain'").count() < 260


@given(st.text("ab<>PSM\né", max_size=30), st.integers(0, 30), st.integers(0, 30), st.booleans())
def test_rotation_is_undone(text, a, b, suffix_first):
    raw = text.encode()
    if not any(mark in raw for mark in (infilling.PREFIX, infilling.SUFFIX, infilling.MIDDLE)):
        cuts = tuple(sorted((min(a, len(raw)), min(b, len(raw)))))
        output = infilling.rearrange(raw, cuts, suffix_first)
        assert infilling.restore(output, "spm" if suffix_first else "psm") == raw
