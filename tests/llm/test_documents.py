"""Corpus operators on small made-up documents, against brute force, exact round trips and held-out labels.

`ODD` holds what tables bring along: nulls, empty, blank and very long texts, repeated rows and
identifiers, and further columns named like the operators' own.
"""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import (byte_bpe, char_models, components, decontaminate, exact_copies, gated_network, languages, repeated_lines, shards,
                          similar_documents, toxicity)
from tests.sql_check import compare, duck

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, key string"
WORDS = "the of and to in river stone light over green market winter paper road seven bright letter".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = prose(9, 30_000)
ODD = [(1, prose(1, 40), "en"), (2, prose(1, 40), "en"), (3, None, "en"), (4, "", None), (5, " \n\t ", "fr"), (6, LONG, "en"), (7, LONG + " end", None),
       (None, prose(2, 20), "en"), (None, prose(2, 20), "en"), (8, prose(3, 30), None), (8, prose(3, 30), None), (8, prose(4, 30), "de"), (9, "ÉTÉ", "fr"),
       (10, "été", "fr"), (11, "one two", "en"), (12, "One TWO", "en"), (13, "x" * 100_000, "en"), (14, prose(1, 39) + " other", "en")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, lang, "s", 0, 1, "r", "k") for i, t, lang in ODD], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(odd, none):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    got = exact_copies.exact_copies(odd, keep="largest").collect()
    assert len(got) == len(ODD) and sum(r.kept for r in got) == len({lower(t) for _, t, _ in ODD})
    for r in got:
        group = [i for i, t, _ in ODD if hashlib.sha256(lower(t).encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(group) and r.keep_id == max((i for i in group if i is not None), default=None)
    smallest = {r.doc_id: r.keep_id for r in exact_copies.exact_copies(odd).collect()}
    assert smallest[2] == 1 and smallest[12] == 11 and smallest[10] == 10
    assert exact_copies.exact_copies(none).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_exact_copies_equal_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    same, detail = compare(exact_copies.document_copies(spark, folder), duck(folder), exact_copies.DOCUMENT_COPIES_SQL)
    assert same, detail


@pytest.mark.parametrize("limit", [1, 500, 10**9])
def test_shards_hold_their_limit(odd, limit):
    got = shards.assign_shards(odd, max_bytes=limit).toPandas()
    assert len(got) == len(ODD)
    sums = got.groupby("shard").n_bytes.agg(["sum", "size"])
    assert ((sums["sum"] <= limit) | (sums["size"] == 1)).all() and (got.groupby("shard").shard_bytes.first() == sums["sum"]).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies inside another


def test_shards_of_nothing(none):
    assert shards.assign_shards(none).count() == 0


def test_repeated_passages(spark, odd, none):
    passage = "\n".join(prose(100 + k, 14) for k in range(6))
    docs = [(k, f"{prose(200 + k, 25)}\n{passage}\n{prose(300 + k, 25)}", "keep") for k in range(5)] + [(9, prose(9, 60), "keep")]
    got = {r.doc.doc_id: r for r in repeated_lines.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string, lines string")).collect()}
    assert got[0].doc.text == docs[0][1] and got[9].doc.text == docs[5][1] and got[0].doc.lines == "keep"
    for k in range(1, 5):
        own = docs[k][1].split("\n")
        assert got[k].n_removed == 6 and got[k].n_lines == 8
        assert got[k].doc.text.split("\n")[0] == own[0] and got[k].doc.text.split("\n")[-1] == own[-1]
    out = repeated_lines.remove_repeated_passages(odd).select("doc.*").collect()
    assert len(out) == len(ODD) and [r.text for r in out if r.doc_id == 3] == [None] and out[0].asDict().keys() == odd.first().asDict().keys()
    assert repeated_lines.remove_repeated_passages(none).count() == 0


@pytest.mark.parametrize("n_lines, n_words", [(100, 5), (7, 8), (6, 10), (60, 1), (1, 40)])
def test_repeated_passages_of_short_lines_go_whole(spark, n_lines, n_words):
    rnd = random.Random(n_lines)
    line = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(n))
    passage = [line(n_words) for _ in range(n_lines)]
    own = [[line(9), line(3)] for _ in range(4)]
    texts = ["\n".join([a, *passage, b]) for a, b in own] + ["\n".join(passage[:1] + [line(6)] + passage[-1:])] * (n_lines > 1)
    got = {r.doc.doc_id: r.doc.text for r in repeated_lines.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {k: t if k in (0, 4) else "\n".join(own[k]) for k, t in enumerate(texts)}


def test_repetition_within_a_text_keeps_its_first_passage(spark):
    verse = "\n".join(prose(800 + k, 4) for k in range(8))
    docs = spark.createDataFrame([(1, "\n".join([verse] * 3)), (2, "\n".join(["one line"] * 500))], "doc_id long, text string")
    got = {r.doc.doc_id: r.doc.text for r in repeated_lines.remove_repeated_passages(docs).collect()}
    assert got[1] == verse and got[2] == "\n".join(["one line"] * 12)


def brute_components(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in docs}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {(i, len(s), root[i]) for i, s in sets}


def test_similar_documents_equal_brute_force(spark, odd, none):
    rnd = random.Random(5)
    docs = []
    for family in range(12):  # copies with more and more changed words
        base = prose(400 + family, rnd.choice([3, 8, 30, 120])).split()
        for copy in range(12):
            words = [rnd.choice(WORDS) + "x" if rnd.random() < 0.004 * copy else w for w in base]
            docs.append((len(docs), " ".join(words)))
    got = similar_documents.link_similar(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)).collect()
    assert {tuple(r) for r in got} == brute_components(docs) and len(got) == len(docs)
    got = similar_documents.link_similar(odd).collect()
    assert len(got) == len(ODD) and {tuple(r) for r in got} == brute_components([(i, t) for i, t, _ in ODD])
    assert similar_documents.link_similar(none).count() == 0


def test_similar_documents_in_large_clusters_equal_brute_force(spark, monkeypatch):
    """Made-up copies of one text, most of them about three quarters alike, in a cluster of several blocks."""
    monkeypatch.setattr(similar_documents, "CLUSTER_BLOCK", 16)
    rnd, base = random.Random(8), prose(77, 100).split()
    docs = [(k, " ".join(rnd.choice(WORDS) + "x" if rnd.random() < 0.02 + 0.0002 * k else w for w in base)) for k in range(90)]
    got = similar_documents.link_similar(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)).collect()
    assert {tuple(r) for r in got} == brute_components(docs) and len({r.component_id for r in got}) > 2


def test_shingle_sets_are_sorted_and_distinct():
    texts = [None, "", " \n", "a", "a b", "a b c d", "a b c d e", "a " * 40, "", "b c d e f a b c d e f a", None]
    sets = similar_documents.shingle_sets(pa.array(texts))
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 1, 1, 1, 0, 6, 0] and all((s[1:] > s[:-1]).all() for s in sets)
    assert sets[6][0] in sets[9] and len({int(s[0]) for s in sets if len(s) == 1}) == 5


def test_shared_tokens_are_sorted_by_the_token_alone(spark):
    found = spark.createDataFrame([(1, 10, None, 10, 40), (1, 11, None, 12, 40),  # members, whose tokens mean nothing
                                   (5, 10, 2, None, None), (5, 11, 3, None, None), (6, 10, 2, None, None), (7, None, None, None, 0)],
                                  "token long, grp long, need int, id long, n_tokens long")
    out = similar_documents.shared(found)
    assert sorted((r.token, r.grp, r.first) for r in out.collect() if r.n_tokens is None) == [(5, 10, 10), (5, 11, 10)]
    assert out.filter("n_tokens IS NOT NULL").count() == 3
    sorts = re.findall(r"Sort \[([^\]]*)\]", out._jdf.queryExecution().executedPlan().toString())
    assert sorts and all(s.startswith("token#") and "," not in s for s in sorts)


def test_families_of_a_cluster_are_sent_once(spark):
    families = spark.range(600).selectExpr("id", "id - id % 2 AS family")
    sent = similar_documents.cluster_blocks(families.selectExpr("family", "0L AS cluster").distinct(), families)
    assert sent.count() == 600 and sent.select("cluster", "i", "j").distinct().count() == 1


def test_components(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1060)] + [(5000, k) for k in range(2000, 2100)]
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    got = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(n, r) for n, r in root.items() if n != r or any(m != n and s == n for m, s in root.items())}


def test_benchmark_passages_equal_brute_force(spark, odd, none):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(k, prose(500 + k, n)) for k, n in enumerate([0, 2, 4, 5, 9, 10, 11, 40])] + [(None, prose(1, 12)), (50, None)]
    docs = [(k, f"{prose(600 + k, k)} {items[k % 8][1][: 7 * k]} {prose(700 + k, 9)}") for k in range(40)] + [(i, t) for i, t, _ in ODD]
    want = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            places = [k for k in range(len(words) - n + 1) if tuple(words[k:k + n]) in windows]
            hit |= {p + k for p in places for k in range(n)}
            found |= {str(item)} if places and item is not None else set()
        want.append((i, len(words), len(hit), tuple(sorted(found))))
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()), key=key) == sorted(want, key=key)
    assert decontaminate.find_passages(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert {r.n_hit for r in decontaminate.find_passages(odd, spark.createDataFrame([], "item_id long, text string")).collect()} == {0}


def test_tokens_round_trip(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    enc = byte_bpe.encoding(byte_bpe.read_ranks(path))
    got = byte_bpe.decode(byte_bpe.encode(odd, path), path).collect()
    assert sorted(bytes(r.decoded).decode() for r in got) == sorted(t or "" for _, t, _ in ODD)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == enc.encode_ordinary(bytes(r.decoded).decode())
    assert byte_bpe.encode(none, path).count() == 0


def test_chunks_join_without_a_seam():
    enc = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)))
    rnd = random.Random(2)
    for trial in range(300):
        text = "".join(rnd.choices(["a", "b", " ", "  ", "\n", "'s", "1", "é", "!", "...", "\t", "漢", "word", "\U0001f600"], k=rnd.randrange(300)))
        text = text.replace(" ", "") if trial % 5 == 0 else text
        parts = [byte_bpe.encode_chunk(enc, *part, overlap=12) for part in byte_bpe.cut(text, 40, 12)]
        assert np.frombuffer(byte_bpe.stitch(parts), "<u4").tolist() == enc.encode_ordinary(text)


def test_languages(spark, data_root, odd, none):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = languages.predict_languages(docs, ~languages.held_out()).join(docs.select("doc_id", "lang"), "doc_id")
    fair = got.filter(languages.held_out()).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert fair[0] > 0.97 and fair[1] > 0.97
    rows = languages.predict_languages(odd, F.lit(True)).collect()
    assert len(rows) == len(ODD) and {(r.lang_pred, r.score, r.accepted) for r in rows if r.doc_id in (3, 4, 5)} == {("und", 0.0, False)}
    assert {r.lang_pred for r in languages.predict_languages(odd, F.lit(False)).collect()} == {"und"}
    assert languages.predict_languages(none, F.lit(True)).count() == 0


def test_large_language_models_give_the_same_result(spark, odd, monkeypatch):
    def found():
        return sorted(languages.predict_languages(odd, F.lit(True)).collect(), key=str)
    carried = found()
    monkeypatch.setattr(languages, "CARRIED_GRAMS", -1)
    assert found() == carried


def test_scoring_memory_is_bounded():
    rng = np.random.default_rng(1)
    texts = pa.array(["".join(map(chr, rng.integers(97, 123, 4000))) for _ in range(1000)])  # random letters
    unknown = np.zeros(0, np.uint64), np.zeros(0)
    models = {("x", part, size): unknown for part in ("share", "rest") for size in range(char_models.ORDER + 1)}
    char_models.letter_codes()
    tracemalloc.start()
    entropy, sizes = char_models.entropies(["x"], 0.5, texts, models)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20 and sizes.tolist() == [4000] * 1000 and np.allclose(entropy, np.log(2))


def test_rare_languages_keep_their_grams(spark):
    """A made-up language with over a million frequent grams beside one labelled sentence of another."""
    large = "".join(chr(k) for k in np.random.default_rng(1).integers(0x4E00, 0x9F00, 1_100_000))
    rare = "Съешь же ещё этих мягких французских булок"
    docs = spark.createDataFrame([(1, large, "aa"), (2, large, "aa"), (3, rare, "ru"), (4, "мягких булок", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.predict_languages(docs, F.lit(True)).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["aa", "aa", "ru", "ru"] and got[3].accepted and got[4].score > 0.9


def test_unknown_scripts_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = spark.createDataFrame([(-1, "Съешь же ещё этих мягких французских булок да выпей чаю " * 5, None)], docs.schema)
    got = languages.predict_languages(docs.unionAll(foreign), F.lit(True)).filter("doc_id = -1").first()
    assert not got.accepted


def test_windows_hold_short_passages_whole():
    for n in (1, 16, 32, 33, 47, 48, 49, 200):
        _, start, size = gated_network.windows(np.array([0, n]))
        for first in range(max(1, n - 15)):
            assert ((start <= first) & (start + size >= min(n, first + 16))).any()


def test_toxicity(spark, data_root, odd, none):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.score_toxicity(docs, labels.filter(~toxicity.held_out())).join(labels, "doc_id").filter(toxicity.held_out()).toPandas()
    toxic = got.toxic == 1
    ranks = got.score.rank()
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.8 and (got.score[~toxic] >= 0.7).mean() < 0.03
    rows = toxicity.score_toxicity(odd, labels).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows) and {r.score for r in rows if r.doc_id in (3, 4, 5)} == {0.0}
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(odd, labels.filter("false")).collect()} == {0.0}
