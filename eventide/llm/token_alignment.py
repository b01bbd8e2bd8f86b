"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes; where both cut at the same byte, the tokens between two such
places form a group. A token of one side is linked to every token of the other side in its group,
and a pair of token ids that many documents link is a likely translation between the vocabularies.

The shorter list of token ends drives a galloping search through the longer one. The common ends
cut both lists into groups, and the differences of their ranks say which tokens face each other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.llm.batches import slices, unpack
from eventide.llm.byte_bpe import PATTERN
from eventide.session import ensure_checkpoint_dir, ship_package
from eventide.sources.tables import load

#: Text bytes aligned at once. Larger blocks ask less often for the same pairs, and take more memory.
BLOCK_BYTES = 4 << 20
#: Text bytes given to a tokenizer at once; its lists of Python integers take many times that.
CALL_BYTES = 1 << 19
#: Links held at once while they are counted.
LINKS = 1 << 22
#: A group's token waits for the next group after each of these: within a side, between sides, between groups.
COMMA, BAR, SEMICOLON = b",|;"


class Vocabulary(NamedTuple):
    """The bytes of all tokens, one after the other, and where each starts (one more entry than tokens)."""

    data: np.ndarray
    starts: np.ndarray


class Tokens(NamedTuple):
    """Token ids of a batch of texts, and the first token of each text (one more entry than texts)."""

    ids: np.ndarray
    rows: np.ndarray


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)]))


def read_byte_bpe(path: str) -> list[bytes]:
    """The tokens of a byte-level BPE file (JSON with vocab and merges) in the order of their ids, without special tokens."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described.get("added_tokens", [])}
    # Printable Latin-1 characters stand for their own byte, the characters from U+0100 for the others in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ids = {token: k for token, k in described["model"]["vocab"].items() if token not in special}
    tokens = sorted(ids, key=ids.__getitem__)
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
    if [ids[t] for t in tokens] != list(range(len(tokens))) or tokens[256:] != merged:
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    return [bytes(byte_of[c] for c in token) for token in tokens]


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: its text with U+2581 as a space, or the one byte that it names."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(pieces.id_to_piece, range(len(pieces))))]


class Tokenizers:
    """Both tokenizers of a task, with the bytes of their tokens."""

    def __init__(self, byte_tokens: list[bytes], piece_model: bytes):
        self.encoding = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(byte_tokens)}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.vocabularies = vocabulary(byte_tokens), vocabulary(piece_bytes(self.pieces))

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of every text by both tokenizers; both see a space before the text."""
        ids = [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], []
        start = size = 0
        for k, text in enumerate(texts):
            size += len(text)
            if size >= CALL_BYTES or k + 1 == len(texts):
                ids[1].extend(np.array(found, np.int32) for found in self.pieces.encode(texts[start:k + 1], num_threads=1))
                start, size = k + 1, 0
        return tuple(Tokens(np.concatenate([np.zeros(0, np.int32), *side]).astype(np.int64), starts_of([len(x) for x in side])) for side in ids)


def starts_of(sizes: Iterable[int]) -> np.ndarray:
    """Where each of several parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - starts_of(sizes)[:-1], sizes)


def gallop(keys: np.ndarray, into: np.ndarray, stride: int = 64) -> np.ndarray:
    """For each of the rising `keys`, the first place of the sorted `into` that isn't smaller.

    Every search starts where an earlier key was found, doubles its step until it has passed the
    key, and halves the last step. All keys between two anchors search at the same time.
    """
    if len(keys) > stride:
        low = np.repeat(gallop(keys[::stride], into, stride), stride)[:len(keys)]
    else:
        low = np.zeros(len(keys), np.int64)
    limit = np.append(into, np.iinfo(np.int64).max)  # passed by no key
    high, step = low.copy(), 1
    behind = np.flatnonzero(limit[high] < keys)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(into))
        behind = behind[limit[high[behind]] < keys[behind]]
        step *= 2
    while len(apart := np.flatnonzero(low < high)):
        middle = (low[apart] + high[apart]) >> 1
        less = limit[middle] < keys[apart]
        low[apart[less]] = middle[less] + 1
        high[apart[~less]] = middle[~less]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks, in each of two rising lists, of the ends that both have."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = gallop(a, b)
    found = np.flatnonzero(b[np.minimum(place, len(b) - 1)] == a)
    return found, place[found]


class Groups(NamedTuple):
    """Aligned tokens of a batch: both sides' tokens, each group's end in both, and each text's first group (one more entry than texts)."""

    a: Tokens
    b: Tokens
    a_ends: np.ndarray
    b_ends: np.ndarray
    rows: np.ndarray


def only(tokens: Tokens, texts: np.ndarray) -> Tokens:
    """Leaves the tokens of some texts; the others have none."""
    sizes = np.diff(tokens.rows)
    return Tokens(tokens.ids[np.repeat(texts, sizes)], starts_of(np.where(texts, sizes, 0)))


def align_texts(tokenizers: Tokenizers, texts: list[str]) -> Groups:
    """Aligns a batch of texts. A text that is empty, or whose tokens don't give back its bytes, has no tokens."""
    sides = tokenizers.tokens(texts)
    raw = [b" " + t.encode() if t else b"" for t in texts]
    n_bytes = np.array([len(r) for r in raw], np.int64)
    sizes = [np.diff(v.starts) for v in tokenizers.vocabularies]
    whole = n_bytes > 0
    for side, size in zip(sides, sizes):
        whole &= np.diff(starts_of(size[side.ids])[side.rows]) == n_bytes
    expected = np.frombuffer(b"".join(r for r, w in zip(raw, whole) if w), np.uint8)
    borders = starts_of(np.where(whole, n_bytes, 0))
    same = whole.copy()
    for side, size, v in zip(sides, sizes, tokenizers.vocabularies):
        ids = only(side, whole).ids
        wrong = np.flatnonzero(v.data[runs(v.starts[ids], size[ids])] != expected)
        same[np.searchsorted(borders, wrong, side="right") - 1] = False
    a, b = (only(side, same) for side in sides)
    a_last, b_last = common_ends(*(np.cumsum(size[side.ids]) for side, size in zip((a, b), sizes)))
    return Groups(a, b, a_last + 1, b_last + 1, np.searchsorted(a_last, a.rows))


def group_digests(groups: Groups) -> list[str]:
    """SHA-256 of each text's groups written as `a1,a2|b1;a3|b2,b3`; empty for a text without tokens."""
    a_sizes, b_sizes = np.diff(groups.a_ends, prepend=0), np.diff(groups.b_ends, prepend=0)
    n = len(groups.a.ids) + len(groups.b.ids)
    if not n:
        return [""] * (len(groups.rows) - 1)
    # Both sides' tokens in the order in which they are written: a group's first side, then its second.
    a_at = np.arange(len(groups.a.ids)) + np.repeat(groups.b_ends - b_sizes, a_sizes)
    b_at = np.arange(len(groups.b.ids)) + np.repeat(groups.a_ends, b_sizes)
    ids, after = np.empty(n, np.int64), np.full(n, COMMA, np.uint8)
    ids[a_at], ids[b_at] = groups.a.ids, groups.b.ids
    after[a_at[groups.a_ends - 1]], after[b_at[groups.b_ends - 1]] = BAR, SEMICOLON
    width = len(str(ids.max()))
    written = np.empty((n, width + 1), np.uint8)
    written[:, width] = after
    shown = np.ones((n, width + 1), bool)
    for k in range(width):
        written[:, width - 1 - k] = 48 + ids // 10 ** k % 10
        shown[:, width - 1 - k] = (ids >= 10 ** k) | (k == 0)
    ends = starts_of(shown.sum(1))[groups.a.rows + groups.b.rows]
    text = written[shown].tobytes()
    return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]


def links(groups: Groups, b_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs of each text, in order: the text, the pair as `a * b_tokens + b`, and how often it is linked."""
    a_sizes, b_sizes = np.diff(groups.a_ends, prepend=0), np.diff(groups.b_ends, prepend=0)
    partners, first = np.repeat(b_sizes, a_sizes), np.repeat(groups.b_ends - b_sizes, a_sizes)
    text = np.repeat(np.arange(len(groups.a.rows) - 1), np.diff(groups.a.rows))
    total, found, start = starts_of(partners), [], 0
    while start < len(partners):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + LINKS, side="right")) - 1)
        part = slice(start, stop)
        pairs = np.repeat(groups.a.ids[part] * b_tokens, partners[part]) + groups.b.ids[runs(first[part], partners[part])]
        found.append(counted(np.repeat(text[part], partners[part]), pairs, np.ones(len(pairs), np.int64)))
        start = stop
    if len(found) == 1:
        return found[0]
    return counted(*(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def counted(text: np.ndarray, pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adds up the counts of equal pairs of the same text."""
    order = np.lexsort((pairs, text))
    text, pairs, n = text[order], pairs[order], n[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
    return text[first], pairs[first], np.add.reduceat(n, first) if len(first) else n


_tokenizers: dict[bytes, Tokenizers] = {}


def shared_tokenizers(byte_tokens: list[bytes], piece_model: bytes) -> Tokenizers:
    """One pair of tokenizers per worker process and vocabularies."""
    key = hashlib.sha256(b"\0".join(byte_tokens) + piece_model).digest()
    if key not in _tokenizers:
        _tokenizers[key] = Tokenizers(byte_tokens, piece_model)
    return _tokenizers[key]


def read_tokenizers(spark: SparkSession, byte_bpe_path: str, piece_path: str):
    """Broadcasts both vocabularies; together they take a few MB, whatever the corpus."""
    with open(piece_path, "rb") as model:
        return spark.sparkContext.broadcast((read_byte_bpe(byte_bpe_path), model.read()))


def align(docs: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `groups`, an array of structs with the token ids a and b that cover the same bytes.

    A text that is null or empty, or whose tokens don't give back its bytes, has no groups. Strings of
    special tokens are ordinary text. Repeated rows keep a row each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    files = read_tokenizers(docs.sparkSession, byte_bpe_path, piece_path)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CALL_BYTES):
            groups = align_texts(shared_tokenizers(*files.value), batch.column("text").to_pylist())
            sides = [pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(side.ids, pa.int32()))
                     for side, ends in ((groups.a, groups.a_ends), (groups.b, groups.b_ends))]
            pairs = pa.ListArray.from_arrays(pa.array(groups.rows, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pairs], ["id", "groups"])

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, f"id {kind}, groups array<struct<a: array<int>, b: array<int>>>").withColumnRenamed("id", id_col))


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def link_documents(docs: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    A pair's count is the number of documents that link it. n_best are the links whose count is the
    highest of all pairs with the same first id, count_sum adds up the counts of all links.

    Texts are aligned once, many to a block. A block keeps its links, and asks once for the count of
    each of its pairs. A text that is null or empty, or whose tokens don't give back its bytes, has
    zeros and an empty digest. Repeated rows count and stay as a document each. Other columns are
    ignored. No rows in, no rows out.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    files = read_tokenizers(spark, byte_bpe_path, piece_path)
    kind = docs.schema[id_col].dataType.simpleString()

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared_tokenizers(*files.value)
        b_tokens = len(tokenizers.vocabularies[1].starts) - 1
        for batch in slices(batches, "text", BLOCK_BYTES):
            groups = align_texts(tokenizers, batch.column("text").to_pylist())
            text, pairs, n = links(groups, b_tokens)
            distinct, place, holders = np.unique(pairs, return_inverse=True, return_counts=True)
            counts = [np.diff(rows) for rows in (groups.a.rows, groups.b.rows, groups.rows)]
            first = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            held = [pa.ListArray.from_arrays(first, pa.array(column, pa.int32())) for column in (place, n)]
            rows = pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, counts), pa.array(group_digests(groups)), *held],
                                              ["id", "n_a", "n_b", "n_groups", "groups_sha256", "place", "n"])
            asked = pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(holders)], ["pair", "holders"])
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(0, 1), *(pa.array([packed(x)], pa.binary()) for x in (rows, asked))],
                                             ["block", "docs", "asked"])

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs in zip(batch.column("block"), batch.column("asked")):
                found = unpack(pairs.as_py())
                yield pa.RecordBatch.from_arrays([pa.repeat(block, found.num_rows), *found.columns], ["block", "pair", "holders"])

    def add_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        docs = unpack(blocks.column("docs")[0].as_py())
        answers = answers.sort_by("pair")  # as the block numbered them
        count, best = (answers.column(c).to_numpy() for c in ("documents", "best"))
        place, n = (docs.column(c).flatten().to_numpy() for c in ("place", "n"))
        row = np.repeat(np.arange(docs.num_rows), np.diff(docs.column("place").offsets.to_numpy()))
        sums = np.zeros((3, docs.num_rows), np.int64)
        for total, values in zip(sums, (n, n * best[place], n * count[place])):
            np.add.at(total, row, values)
        return pa.Table.from_arrays([*(docs.column(c) for c in ("id", "n_a", "n_b", "n_groups")), *map(pa.array, sums), docs.column("groups_sha256")],
                                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    with_pieces = sentencepiece.SentencePieceProcessor(model_proto=files.value[1])
    blocks = (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .mapInArrow(to_blocks, "block long, docs binary, asked binary").checkpoint())
    pairs = blocks.select("block", "asked").mapInArrow(asked, "block long, pair long, holders long")
    # One id meets at most the other vocabulary, so these windows stay small.
    same_id = Window.partitionBy(F.floor(F.col("pair") / len(with_pieces)))
    counts = (pairs.groupBy("pair").agg(F.sum("holders").alias("documents"))
              .select("pair", "documents", (F.col("documents") == F.max("documents").over(same_id)).cast("long").alias("best")))
    answers = pairs.select("block", "pair").join(counts, "pair")
    return (blocks.select("block", "docs").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
            .withColumnRenamed("id", id_col))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_documents(load(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
