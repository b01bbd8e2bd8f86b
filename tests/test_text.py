"""Text jobs without a SQL statement, checked against plain-Python versions."""

import re
import unicodedata

import pandas as pd

from eventide.plans import text


def _clean(tx):
    kept = "".join(ch for ch in tx if ord(ch) <= 0xFFFF and not (
        unicodedata.category(ch).startswith("C") or unicodedata.category(ch) == "So" or 0xFE00 <= ord(ch) <= 0xFE0F))
    return re.sub(" {2,}", " ", kept)


def _java_split(tx, sep=","):
    parts = tx.split(sep)
    if tx == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_clean_text_matches_unicode_database(spark, data_root):
    for ds in ("odd", "sf0.01"):
        got = {r.doc_id: (r.cleaned, r.removed) for r in text.clean_text(spark, f"{data_root}/{ds}").collect()}
        docs = pd.read_parquet(f"{data_root}/{ds}/documents.parquet")
        for did, tx in zip(docs.doc_id, docs.text):
            want = (None, None) if tx is None else (_clean(tx), len(tx) - len(_clean(tx)))
            assert got[did] == want, did


def test_clean_text_small_cases(spark):
    # Made-up strings: emoji, a variation selector, control characters and a new-in-Unicode-14 letter.
    rows = [(1, "a\u0000b  \tc\U0001F600d\uFE0F e  \u0870x  y\u20ac"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.cleaned, r.removed) for r in text.clean_text_frame(df).collect()}
    assert got[1] == ("ab cd e \u0870x y\u20ac", 7)
    assert got[2] == (None, None)
    assert got[3] == ("", 0)


def test_split_to_rows_matches_java_split(spark, data_root):
    for ds in ("odd", "sf0.01"):
        got = sorted((r.doc_id, r.position, r.piece) for r in text.split_to_rows(spark, f"{data_root}/{ds}").collect())
        docs = pd.read_parquet(f"{data_root}/{ds}/documents.parquet")
        want = sorted((int(d), i, p) for d, tx in zip(docs.doc_id, docs.text) if tx is not None
                      for i, p in enumerate(_java_split(tx)))
        assert got == want


def test_split_edge_cases(spark):
    rows = [(1, "a,,b,,"), (2, ",,,"), (3, ""), (4, ",a"), (5, "x，y"), (6, "a,,\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", text.F.lit("en"))
    got = sorted((r.doc_id, r.position, r.piece) for r in text.split_to_rows_frame(df).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, ""), (4, 0, ""), (4, 1, "a"), (5, 0, "x，y"),
                   (6, 0, "a"), (6, 1, ""), (6, 2, "\n")]
