import hashlib
import re

import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from placepulse.llm import fill_in_middle


def expected(key, text, share, suffix_first, seed=7):
    """(lines, form, prefix, middle, output) of one document, with plain strings."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digits[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= share:
        return len(lines), "plain", None, None, text
    if d % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [*ODD_TEXTS, *[prose(i, i).replace(" w1", "\nw1") for i in range(60)], "a\nb\n\n\nc", "\n", "one\r\ntwo", "é\nü\n漢\n",
         "own <P> mark", "<", "<P", "P>\n<S\n>", "<M>", "ends in <\n<", "line\n" * 700_000, "x" * 3_000_000]


@pytest.mark.parametrize("share,suffix_first", [(100, 50), (60, 0)])
def test_outputs_equal_plain_strings_and_restore_exactly(spark, share, suffix_first):
    docs = documents(spark, TEXTS, form=[1] * len(TEXTS), output=[2] * len(TEXTS))
    docs = docs.union(docs.limit(3)).union(docs.filter("doc_id = 25").withColumn("doc_id", F.lit(None).cast("long")))
    rows = fill_in_middle.restore(fill_in_middle.rearrange(docs, share, suffix_first)).collect()
    assert len(rows) == len(TEXTS) + 4
    for r in rows:
        text = TEXTS[25 if r.doc_id is None else r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, share, suffix_first)
        assert r.restored == (text or "")


def test_empty_table_and_damaged_outputs(spark):
    assert fill_in_middle.rearrange(documents(spark, TEXTS).limit(0)).count() == 0
    rows = [("psm", "no marks"), ("psm", "<S>a<P>b<M>c"), ("spm", "<S>a<P>b<M>c"), ("psm", None), (None, "<P>a<S>b<M>c"), ("psm", "x<P>a<S>b<M>c")]
    found = fill_in_middle.restore(spark.createDataFrame(rows, "form string, output string")).collect()
    assert [r.restored for r in found] == ["no marks", "<S>a<P>b<M>c", "bca", "", "<P>a<S>b<M>c", "x<P>a<S>b<M>c"]
