"""Byte-level BPE: encoding whole texts to token ids, and decoding ids to the same bytes.

The split pattern cuts a text into pieces that are encoded separately, but finding the pieces is
sequential. Long texts are therefore cut into overlapping chunks that tasks split at the same
time. A chunk may start inside a piece; it soon finds the same borders as the chunk before it,
and from the first common border on, its pieces are the text's own. There the chunks are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import slices
from eventide.session import ship_package
from eventide.sources.tables import load

#: How texts are split before the rank files apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Between a visible character and white space, every split has a border, wherever it began.
SAFE_END = regex.compile(r"\S(?=\s)")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path} does not number its tokens from 0 without gaps")
    return [token for _, token in pairs]


_encodings: dict[int, tiktoken.Encoding] = {}


def encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    """One encoding per worker process and vocabulary."""
    key = hash(tuple(tokens[-99:])) ^ len(tokens)
    if key not in _encodings:
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)},
                                            special_tokens={})
    return _encodings[key]


def ids_of(enc: tiktoken.Encoding, text: str) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return enc.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def cut(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, int, str]]:
    """Overlapping chunks of a text: where each starts, where the one before it ended, and its text."""
    start = before = 0
    while len(text) - start > chunk + overlap and (safe := SAFE_END.search(text, start + chunk - 1)):
        yield start, before, text[start:safe.end()]
        before = safe.end()
        start = before - overlap
    yield start, before, text[start:]


def encode_chunk(enc: tiktoken.Encoding, start: int, before: int, text: str, overlap: int = OVERLAP) -> list[tuple[int, bytes]]:
    """The chunk's pieces with their positions in the whole text: singly where chunks overlap, as one piece between.

    An empty piece marks the end, which is a border of the next chunk too.
    """
    borders = [start + m.start() for m in regex.finditer(PATTERN, text)]
    end = start + len(text)
    kept = [b for b in borders if b <= before or b >= end - overlap]
    return [(a, ids_of(enc, text[a - start:b - start])) for a, b in zip(kept, [*kept[1:], end])] + [(end, b"")]


def stitch(parts: list[list[tuple[int, bytes]]]) -> bytes:
    """Joins the chunks of one text, in order, each from the first border that it has in common with the one before."""
    out, begin = [], 0
    for k, pieces in enumerate(parts):
        if k + 1 < len(parts):
            later = {at for at, _ in parts[k + 1]}
            end = next(at for at, _ in pieces if at >= begin and at in later)
        else:
            end = float("inf")
        out += [ids for at, ids in pieces if begin <= at < end]
        begin = end
    return b"".join(out)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ids, its tokens as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Strings of special tokens are ordinary text. Repeated
    identifiers keep a row each. Other columns of `docs` are ignored.
    """
    ship_package(docs.sparkSession)
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(tokens.value)
        for batch in slices(batches, "text"):
            ids = [ids_of(enc, text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for key, row, text in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "text"))):
                for start, before, part in cut(text):
                    yield pa.RecordBatch.from_pylist([{"id": key, "row": row, "start": start, "before": before, "text": part}],
                                                     pa.schema([batch.schema.field("id"), ("row", pa.int64()), ("start", pa.int64()),
                                                                ("before", pa.int64()), ("text", pa.string())]))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(tokens.value)
        for batch in slices(batches, "text"):
            found = [encode_chunk(enc, *part) for part in zip(*(batch.column(c).to_pylist() for c in ("start", "before", "text")))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "row", "start")), pa.array([[at for at, _ in f] for f in found], pa.list_(pa.int64())),
                 pa.array([[ids for _, ids in f] for f in found], pa.list_(pa.binary()))], ["id", "row", "start", "at", "ids"])

    def joined(table: pa.Table) -> pa.Table:
        parts = table.sort_by("start").to_pydict()
        ids = stitch([list(zip(at, ids)) for at, ids in zip(parts["at"], parts["ids"])])
        return table.select(["id"]).slice(0, 1).append_column("ids", pa.array([ids], pa.binary()))

    short = F.length("text") <= CHUNK + OVERLAP
    one = rows.filter(short).mapInArrow(whole, f"id {kind}, ids binary")
    many = (rows.withColumn("row", F.monotonically_increasing_id()).filter(~short)
            .mapInArrow(chunks, f"id {kind}, row long, start long, before long, text string")
            .repartition("row", "start")
            .mapInArrow(pieces, f"id {kind}, row long, start long, at array<long>, ids array<binary>")
            .groupBy("row").applyInArrow(joined, f"id {kind}, ids binary"))
    return one.unionAll(many).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids of each row stand for, joined without gaps; null ids give null."""
    ship_package(encoded.sparkSession)
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(tokens.value)
        for batch in batches:
            ids = batch.column(ids_col)
            for k in range(0, batch.num_rows, 500):
                part = ids.slice(k, 500)
                texts = [None if x is None else enc.decode_bytes(memoryview(x).cast("I").tolist()) for x in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 500) for c in batch.columns), pa.array(texts, pa.binary())],
                                                 [*batch.schema.names, bytes_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{fields}, `{bytes_col}` binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's tokens, and of the bytes that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode(load(spark, data_dir, "documents"), path)
    return (decode(encoded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)}), path)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
