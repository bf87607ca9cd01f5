"""Rearranged texts against a plain version over whole strings."""

import hashlib
import random
import re

import pytest
from tests.llm.rows import ODD_TEXTS, documents

from pitwall.llm import infilling


def _plain(key, text):
    """The rearranged text and its form, by slicing the string."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", None, None, len(units)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = (f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm"
           else f"<P>{prefix}<S>{suffix}<M>{middle}")
    return out, form, len(prefix), len(middle), len(units)


@pytest.mark.parametrize("frame_chars", [1, 7, 16_384])
def test_same_as_slicing_the_text(spark, frame_chars):
    rng = random.Random(frame_chars)
    texts = [text or "" for text in ODD_TEXTS] + ["a <S> mark", "<", "P>", "<P", "é" * 30] + [
        "".join(rng.choices("ab <>PSM é\n", k=rng.randint(0, 60))) for _ in range(120)]
    stored = infilling.compress_texts(documents(spark, texts, units="extra"),
                                      frame_chars=frame_chars)
    found = infilling.fill_in_middle(stored).collect()
    assert len(found) == len(texts)
    for row in found:
        text = b"".join(infilling.read_text(row.frames)).decode()
        assert (text, row.form, row.prefix_chars, row.middle_chars, row.n_units) == _plain(
            row.doc_id, texts[row.doc_id])
        assert b"".join(infilling.restore_text(row.frames, row.form)).decode() == texts[row.doc_id]
        assert row.units == "extra"


def test_no_rows_and_missing_values(spark):
    rows = spark.createDataFrame([(None, None), (None, "some text")], "doc_id long, text string")
    found = infilling.fill_in_middle(infilling.compress_texts(rows)).collect()
    assert sorted(row.n_units for row in found) == [0, 3]
    assert infilling.fill_in_middle(infilling.compress_texts(documents(spark, []))).count() == 0
