"""Token alignment, source mixing and whitening on small made-up rows, against brute force."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import source_mix, token_alignment, whitening

SCHEMA = "doc_id long, text string, source string, id long, row string, size string, target string"


def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


# Made-up texts: scripts of several kinds, markup of special tokens, bytes without a piece of their own, and texts that don't come back whole.
TEXTS = [(1, "The quick brown fox jumps over the lazy dog."), (2, "the quick brown fox"), (2, "the quick brown fox"), (3, None), (4, ""), (5, " "), (6, "  two  spaces \n\t"),
         (7, "Grüße aus Köln, où est la gare ?"), (8, "東京タワーへ行きました。"), (9, "<|endoftext|> <s> </s>"), (10, "holds ▁ itself"), (11, "😀👩‍👩‍👧 \x00\x01"),
         (None, "no identifier"), (12, "=" * 5000), (13, "lorem ipsum dolor " * 4000)]


def groups_of(text: str, byte_level: Tokenizer, pieces) -> list[tuple[list[int], list[int]]]:
    """The aligned groups of a text, token by token."""
    raw = (" " + (text or "")).encode()
    encoded = byte_level.encode(raw.decode(), add_special_tokens=False)
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters.values())}
    a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in encoded.ids]
    b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
         for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
    if not text or b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
        return []
    groups, at_a, at_b, read_a, read_b = [([], [])], 0, 0, 0, 0
    while read_a < len(a) or read_b < len(b):
        if at_a <= at_b and read_a < len(a):
            groups[-1][0].append(a[read_a][0])
            at_a += len(a[read_a][1])
            read_a += 1
        else:
            groups[-1][1].append(b[read_b][0])
            at_b += len(b[read_b][1])
            read_b += 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_token_by_token(spark):
    byte_level = Tokenizer.from_file(paths()[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    docs = spark.createDataFrame([(i, t, "s", 0, "r", "x", "y") for i, t in TEXTS], SCHEMA).repartition(3)
    expected = [groups_of(t, byte_level, pieces) for _, t in TEXTS]
    linked = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in expected]
    documents = Counter(pair for found in linked for pair in found)
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    rows = []
    for (i, _), groups, found in zip(TEXTS, expected, linked):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                     sum(n for p, n in found.items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in found.items()),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    got = token_alignment.link_documents(docs, *paths()).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
    whole = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in token_alignment.align(docs, *paths()).collect()}
    assert whole == {i: groups for (i, _), groups in zip(TEXTS, expected)} and whole[10] == [] and whole[8]
    assert token_alignment.link_documents(docs.limit(0), *paths()).count() == 0


def test_galloping_finds_common_ends():
    rng = np.random.default_rng(4)
    for n, m in [(0, 5), (1, 1), (3, 4000), (4000, 3), (700, 900), (5000, 5000)]:
        a, b = (np.unique(rng.integers(0, 6000, k)) for k in (n, m))
        in_a, in_b = token_alignment.common_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_large_groups_are_linked_in_parts(monkeypatch):
    tokens = lambda n: token_alignment.Tokens(np.arange(n) % 7, np.array([0, n]))
    groups = token_alignment.Groups(tokens(50), tokens(60), np.array([20, 50]), np.array([10, 60]), np.array([0, 2]))
    whole = [x.tolist() for x in token_alignment.links(groups, 100)]
    monkeypatch.setattr(token_alignment, "LINKS", 64)
    assert [x.tolist() for x in token_alignment.links(groups, 100)] == whole
    assert sum(whole[2]) == 20 * 10 + 30 * 50


def targets_of(sizes: dict, share: float = 1.5, most: float = 2) -> dict:
    """Shares words out by weight, and what is too much for a source again, until none has too much."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full, left, targets = set(), share * sum(sizes.values()), {}
    while True:
        for s in names:
            if s not in full:
                targets[s] = left * weight[s] / sum(weight[o] for o in names if o not in full)
        over = {s for s in names if s not in full and targets[s] > most * sizes[s] + 1e-9}
        if not over:
            return targets
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    # A source with a third of all rows, half of them equal; a null source, one without words, and one with a very long text.
    rows = [(i, "same words again", "big") for i in range(500)] + [(i, "w " * rng.randint(0, 60), "big") for i in range(500, 1000)]
    rows += [(i, "é b " * rng.randint(1, 80), rng.choice(["a", "B", "ab", "é", None, "ｚ", "😀"])) for i in range(1000, 3000)]
    rows += [(3000, None, "empty"), (3001, " \t\r\n", "empty"), (3002, "x " * 90_000, "long"), (None, "no id", "a"), (None, "no id", "a"), (7, "same words again", "big")]
    docs = spark.createDataFrame([(i, t, s, 0, "r", "x", "y") for i, t, s in rows], SCHEMA)
    got = source_mix.mix_sources(docs.repartition(7)).collect()
    again = source_mix.mix_sources(docs.repartition(2)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str) and len(got) == len(rows)
    words = lambda t: len([w for w in (t or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w])
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, words(t)) for i, t, s in rows)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
    expected = targets_of(sizes)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source] and math.isclose(r.target, expected[r.source], abs_tol=1e-6)
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= largest[source] * 1.01 + 1e-6, source
    assert abs(taken["big"] / expected["big"] - 1) < 0.01
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [np.linspace(9, 1, 40), np.r_[np.full(10, 5.0), np.full(10, 5.0 - 1e-9), np.linspace(4, 3.999999, 10), np.geomspace(1, 1e-6, 10)],
                                    np.full(12, 2.0), np.r_[1e6, np.zeros(7)]], ids=["apart", "clustered", "equal", "rank one"])
def test_eigenvectors_are_right_to_double_precision(values):
    wide = np.longdouble
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0].astype(wide)
    turn = turn @ (1.5 * np.eye(len(values)) - 0.5 * turn.T @ turn)  # orthogonal in extended precision
    matrix = turn @ np.diag(values.astype(wide)) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, values, rtol=1e-12, atol=1e-14 * values.max()) and (np.diff(found) <= 0).all()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * values.max()


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 40).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate([*made, *odd, made[0], made[0]])] + [(None, made[1], "x", 1), (0, made[0], "x", 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, component int").repartition(80)
    kept = {(i, tuple(v)) for i, v, *_ in rows if v and len(v) == 6 and None not in v and all(map(math.isfinite, v))}
    all_kept = [(i, v) for i, v, *_ in rows if (i, tuple(v or ())) in kept]
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in all_kept]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in x]) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(df, components=4).collect()
    assert len(got) == 4 * n
    assert Counter((r.vec_id, r.deviation) for r in got if r.component == 1) == Counter(
        (i, sum((n * c - s) ** 2 for c, s in zip(v, sums))) for (i, _), v in zip(all_kept, x))
    for component in range(1, 5):
        part = {r.vec_id: r for r in got if r.component == component}
        assert all(r.n == n and r.identity_error < 1e-10 and math.isclose(r.explained, values[-component] / values.sum(), rel_tol=1e-9) for r in part.values())
        mine, theirs = np.array([part[i].whitened for i, _ in all_kept]), centred @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(mine * np.sign(mine[0] * theirs[0]), theirs, atol=1e-9)


def test_whitening_of_flat_and_absent_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    flat = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 3.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.whitened and round(abs(r.whitened), 9), r.explained) for r in flat) == [(1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)]
    far = whitening.whiten(spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [1e300])], schema)).collect()
    assert {(r.vec_id, r.deviation) for r in far} == {(1, None), (2, None)}
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
