"""Documents with similar sets of five-word shingles, linked exactly through a token-group matrix.

Documents of a batch that are much alike form a group, held together by its first document. A
token is a shingle; the matrix says which groups hold a token, counting only each document's rarest
tokens, as two similar documents must share some of those. Groups that share too few of them can't
hold a similar pair and are never opened. Families that may hold one form a cluster, in which each
document is compared with those of other families, in blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.llm import components, filters
from eventide.llm.batches import byte_table, distinct, flat, mix, ngrams, slices, words
from eventide.session import ensure_checkpoint_dir, release, ship_package
from eventide.sources.tables import load

#: Words are separated by ASCII white space alone.
WORD_BYTES = ~byte_table([0x20, *range(0x09, 0x0E)])
SHINGLE = 5
#: Tokens are counted by their first bits, to tell which are frequent.
COUNT_BITS = 18
#: A document is tried against so many groups of its batch; more only mean smaller groups.
TRIED_GROUPS = 8
#: Documents compared at once on either side.
BLOCK = 128
#: Documents of a cluster that are sent together; only larger clusters send a document more than once.
CLUSTER_BLOCK = 1024
SKETCH_BITS = 2048
#: A first, shorter sketch is kept as numbers, so that pairs of documents are weeded out before anything is sent.
HINTS = ["hint0", "hint1", "hint2", "hint3"]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle, no words make an empty set."""
    data, offsets = flat(texts)
    found = words(data, offsets, WORD_BYTES)
    grams = ngrams(found.hash, SHINGLE)
    out = []
    for first, end in zip(found.rows[:-1], found.rows[1:]):
        n = end - first
        out.append(distinct(grams[first:end - SHINGLE + 1]) if n >= SHINGLE else ngrams(found.hash[first:end], n)[:n])
    return out


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """At least three quarters of the tokens in either set are in both."""
    low, high = sorted((len(a), len(b)))
    if 4 * low < 3 * high or not low:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 75 * (low + high - both)


def sketch(tokens: np.ndarray, slots: int = SKETCH_BITS) -> bytes:
    """For each slot whether an odd number of tokens falls into it.

    The sketches of two sets never differ in more slots than the sets differ in tokens.
    """
    return np.packbits(np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1).tobytes()


def required(n: int) -> int:
    """How many of their rarest tokens two similar documents share, if the smaller has n tokens."""
    return max(n // 50, min(n // 6, 8)) + 1


def rarest(tokens: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The tokens among which a similar document must share `required` ones, in the corpus-wide order of rarity."""
    n = len(tokens)
    order = np.lexsort((tokens, frequency[(tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))
    return tokens[order[:n - (3 * n + 3) // 4 + required(n)]]


def token_frequencies(rows: DataFrame) -> np.ndarray:
    """A small class number per slot of tokens: 0 for usual counts, then one more with each doubling above them."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches, "text"):
            tokens = np.concatenate(shingle_sets(batch.column("text")))
            total += np.bincount((tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = np.zeros(1 << COUNT_BITS)
    found = rows.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[found["slot"]] = found["n"]
    usual = np.median(counts)
    noise = 5 * np.sqrt(usual) + 5
    return np.where(counts - usual > noise, 1 + np.log2(np.maximum(counts - usual, noise) / noise), 0).astype(np.uint8)


def batch_groups(ids: list, sets: list[np.ndarray], frequency: np.ndarray) -> tuple[list[int], dict[int, list[np.ndarray]]]:
    """For each row the row that leads its group, and for each leader its members' rarest tokens.

    Members are similar to their leader. Rows without an identifier or tokens lead themselves.
    """
    leaders: list[int] = []
    tokens: dict[int, list[np.ndarray]] = {}
    by_token: dict[int, list[int]] = {}
    equal: dict[bytes, int] = {}
    for k, own in enumerate(sets):
        leader = k
        if ids[k] is not None and len(own):
            whole = own.tobytes()
            if whole in equal:
                leaders.append(equal[whole])
                continue
            rare = rarest(own, frequency)
            near = by_token.setdefault(int(rare[0]), [])
            leader = next((j for j in near[:TRIED_GROUPS] if similar(own, sets[j])), k)
            if leader == k:
                near.append(k)
            equal[whole] = leader
            tokens.setdefault(leader, []).append(rare)
        leaders.append(leader)
    return leaders, tokens


def matrix(rows: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Members (n_tokens is set: id belongs to grp) and entries of the token-group matrix (n_tokens is null)."""
    shared = rows.sparkSession.sparkContext.broadcast(frequency)
    names = ["token", "grp", "need", "id", "n_tokens", "sketch", *HINTS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("id").to_pylist()
            sets = shingle_sets(batch.column("text"))
            leaders, tokens = batch_groups(ids, sets, shared.value)
            hints = np.frombuffer(b"".join(sketch(s, 64 * len(HINTS)) for s in sets), np.int64).reshape(len(ids), -1).T
            spread = mix(np.arange(len(ids), dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array([ids[k] for k in leaders], pa.int64()), pa.nulls(len(ids), pa.int32()),
                                              batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([sketch(s) for s in sets], pa.binary()), *map(pa.array, hints)], names)
            if tokens:
                unions = [distinct(np.concatenate(t)) for t in tokens.values()]
                sizes = [len(u) for u in unions]
                smallest = {}
                for k, leader in enumerate(leaders):
                    smallest[leader] = min(smallest.get(leader, len(sets[k])), len(sets[k]))
                n = sum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(unions).view(np.int64)), pa.array(np.repeat([ids[k] for k in tokens], sizes), pa.int64()),
                     pa.array(np.repeat([required(smallest[k]) for k in tokens], sizes), pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.binary()), *(pa.nulls(n, pa.int64()) for _ in HINTS)], names)

    return rows.select("id", "text").mapInArrow(run, "token long, grp long, need int, id long, n_tokens long, sketch binary, " + ", ".join(f"{h} long" for h in HINTS))


def shared(found: DataFrame) -> DataFrame:
    """All members, and the entries whose token several groups hold, with the smallest of those as `first`.

    Rows are sorted by the token alone, since Spark sorts single numbers fastest. A member's token is
    arbitrary; if an entry has it too, that entry only stays for nothing.
    """
    same = Window.partitionBy("token")
    return (found.withColumns({"groups": F.count("*").over(same), "first": F.min("grp").over(same)})
            .filter("n_tokens IS NOT NULL OR groups > 1").drop("groups"))


def packed(tokens: np.ndarray) -> bytes:
    """Sorted tokens by their first 48 bits, which tell the few thousand of two documents apart."""
    return tokens.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def sets_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Columns id and tokens (packed) for the wanted identifiers and a few others."""
    bits = rows.sparkSession.sparkContext.broadcast(filters.build(wanted.select(F.xxhash64("id").alias("hash"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(filters.passes(bits.value, batch.column("hash").to_numpy().view(np.uint64))))
            if batch.num_rows:
                tokens = pa.array([packed(s) for s in shingle_sets(batch.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    return rows.filter("id IS NOT NULL").select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(run, "id long, tokens binary")


def spare(bits: np.ndarray, sizes: np.ndarray, other_bits: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """For each pair of sketches how far it is from ruling out similar documents; negative if it does.

    That is so if more than a quarter of the union must differ.
    """
    out = np.empty((len(sizes), len(other_sizes)), np.int64)
    for k in range(0, len(sizes), 32):
        apart = np.bitwise_count(bits[k:k + 32, None] ^ other_bits[None]).sum(axis=2, dtype=np.int64)
        out[k:k + 32] = sizes[k:k + 32, None] + other_sizes[None] - 7 * apart
    return out


def may_match(table: pa.Table) -> pa.Table:
    """The documents of a block whose sketch allows a similar one on the other side."""
    asks = np.array(table.column("asks").to_pylist(), bool)
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(asks), -1)
    sizes = table.column("n_tokens").to_numpy()
    near = spare(bits[asks], sizes[asks], bits[~asks], sizes[~asks]) >= 0
    keep = np.zeros(len(asks), bool)
    keep[asks], keep[~asks] = near.any(axis=1), near.any(axis=0)
    return table.drop_columns(["n_tokens", "sketch"]).filter(pa.array(keep))


def compare(table: pa.Table) -> pa.Table:
    """A link from each asking document of a block to one similar document on the other side, if there is any."""
    rows = [(i, asks, unpacked(t)) for i, asks, t in zip(*(table.column(c).to_pylist() for c in ("id", "asks", "tokens")))]
    asked = [(i, t) for i, asks, t in rows if not asks]
    union = distinct(np.concatenate([t for _, t in asked])) if asked else np.zeros(0, np.uint64)
    links = []
    for i, asks, tokens in rows:
        if asks and 4 * len(np.intersect1d(tokens, union, assume_unique=True)) >= 3 * len(tokens):
            match = next((j for j, t in asked if similar(tokens, t)), None)
            links += [(i, match)] if match is not None else []
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents of either side of a cluster's block; the same ones if it meets itself."""
    slot, i, j = (table.column(c).to_numpy() for c in ("slot", "i", "j"))
    return np.flatnonzero(slot == i), np.flatnonzero(slot == j)


def near_others(table: pa.Table) -> pa.Table:
    """The documents of a cluster's block whose sketch allows a similar one in another family."""
    left, right = sides(table)
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(table), -1)
    sizes, family = table.column("n_tokens").to_numpy(), table.column("family").to_numpy()
    near = (spare(bits[left], sizes[left], bits[right], sizes[right]) >= 0) & (family[left][:, None] != family[right][None])
    keep = np.zeros(len(table), bool)
    keep[left[near.any(axis=1)]] = True
    keep[right[near.any(axis=0)]] = True
    return table.drop_columns(["n_tokens", "sketch"]).filter(pa.array(keep))


def join_families(table: pa.Table) -> pa.Table:
    """Links that join all families of a cluster's block with similar documents; likelier pairs are tried first."""
    left, right = sides(table)
    ids, family = table.column("id").to_pylist(), table.column("family").to_numpy().copy()
    sets = [unpacked(t) for t in table.column("tokens").to_pylist()]
    sizes = np.array([len(t) for t in sets])
    bits = np.frombuffer(b"".join(sketch(t >> np.uint64(16)) for t in sets), np.uint64).reshape(len(sets), -1)
    links = []
    for k in left:
        room = spare(bits[k:k + 1], sizes[k:k + 1], bits[right], sizes[right])[0]
        near = np.flatnonzero((room >= 0) & (family[right] != family[k]))
        for other in right[near[np.argsort(-room[near])]]:
            if family[other] != family[k] and similar(sets[k], sets[other]):
                links.append((ids[k], ids[other]))
                family[family == family[other]] = family[k]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def cluster_blocks(clusters: DataFrame, families: DataFrame) -> DataFrame:
    """Where each document of a cluster is sent: to block i, j from the cluster's part `slot`.

    A cluster is cut into parts that meet each other once. Most have one, so that each document is sent
    once, whatever number of families it is compared with.
    """
    held = families.join(clusters, "family")
    blocks = held.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).alias("blocks"))
    return (held.join(blocks, "cluster").withColumn("slot", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("cluster", F.least("slot", "met").alias("i"), F.greatest("slot", "met").alias("j"), "slot", "id", "family"))


def links_within(clusters: DataFrame, families: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """Links a, b between documents of different families in a cluster. clusters: family and cluster; families: id and family."""
    block = ["cluster", "i", "j"]
    near = (cluster_blocks(clusters, families).join(members.select("id", "n_tokens", "sketch"), "id").select(*block, "slot", "id", "family", "n_tokens", "sketch").groupBy(*block)
            .applyInArrow(near_others, "cluster long, i long, j long, slot long, id long, family long").distinct().checkpoint())
    release(rows.sparkSession)
    found = near.join(sets_of(rows, near.select("id").distinct()), "id").groupBy(*block).applyInArrow(join_families, "a long, b long").checkpoint()
    release(rows.sparkSession)
    return found


def links_between(pairs: DataFrame, families: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """Links a, b between documents of paired families. pairs: asking and asked; families: id and family.

    Both sides are cut into blocks that meet each other once; sketches decide which documents send
    their tokens there.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = pairs.join(sizes.toDF("asking", "asking_blocks"), "asking").join(sizes.toDF("asked", "asked_blocks"), "asked")
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    block = ["asking", "asked", "i", "j"]
    asking = (pairs.join(families.toDF("id", "asking"), "asking")
              .select("asking", "asked", own("asking_blocks").alias("i"), every("asked_blocks").alias("j"), "id", F.lit(True).alias("asks")))
    asked = (pairs.join(families.toDF("id", "asked"), "asked")
             .select("asking", "asked", every("asking_blocks").alias("i"), own("asked_blocks").alias("j"), "id", F.lit(False).alias("asks")))
    near = (asking.unionAll(asked).join(members.select("id", "n_tokens", "sketch"), "id").groupBy(*block)
            .applyInArrow(may_match, "asking long, asked long, i long, j long, id long, asks boolean").distinct().checkpoint())
    release(rows.sparkSession)
    found = near.join(sets_of(rows, near.select("id").distinct()), "id").groupBy(*block).applyInArrow(compare, "a long, b long").checkpoint()
    release(rows.sparkSession)
    return found


def overlapping(entries: DataFrame, families: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of families (the smaller one asking) whose matrix rows share as many tokens as a similar pair must.

    Two families of one document each must also have sketches that allow it.
    """
    here = Window.partitionBy("token")
    held = (entries.join(families.toDF("grp", "family"), "grp").select("token", "family", "need").repartition("token")
            .withColumns({"first": F.min("family").over(here), "last": F.max("family").over(here)}).filter("first <> last")
            .groupBy("token", "family").agg(F.min("need").alias("need")).checkpoint())  # else built again for each side of the join below
    sizes = (families.groupBy("family").agg(F.count("*").alias("size"), F.first("id").alias("id"))
             .join(members.select("id", "n_tokens", *HINTS), "id", "left").drop("id"))
    sizes = sizes.filter("size = 1").unionAll(sizes.filter("size > 1").dropDuplicates(["family"]))
    pairs = (held.join(held.toDF("token", "other", "other_need"), "token").filter("family < other").groupBy("family", "other")
             .agg(F.count("*").alias("shared"), F.min(F.least("need", "other_need")).alias("need")).filter("shared >= need")
             .join(sizes, "family").join(sizes.toDF("other", *(f"other_{c}" for c in sizes.columns[1:])), "other"))
    apart = sum(F.bit_count(F.col(h).bitwiseXOR(F.col(f"other_{h}"))) for h in HINTS)
    pairs = pairs.filter((F.col("size") > 1) | (F.col("other_size") > 1) | (7 * apart <= F.col("n_tokens") + F.col("other_n_tokens")))
    small = F.col("size") <= F.col("other_size")
    return pairs.select(F.when(small, F.col("family")).otherwise(F.col("other")).alias("asking"),
                        F.when(small, F.col("other")).otherwise(F.col("family")).alias("asked")).distinct().checkpoint()


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest identifier reachable over similar documents.

    Identifiers are integers. Rows that repeat an identifier are one document with several texts: a
    link of any of them links all. A row without an identifier links with nothing and has no
    component. Null, empty and blank texts have no shingles and are their own component. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    root = ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequency = token_frequencies(rows)
    path = f"{root}/token-groups-{uuid.uuid4().hex}"
    shared(matrix(rows, frequency)).withColumn("member", F.col("n_tokens").isNotNull()).write.partitionBy("member").parquet(path)
    stored = spark.read.schema("token long, grp long, need int, id long, n_tokens long, sketch binary, first long, member boolean, " + ", ".join(f"{h} long" for h in HINTS)).parquet(path)
    release(spark)
    members, entries = stored.filter("member"), stored.filter("NOT member")
    inner = members.filter("id <> grp").select(F.col("id").alias("a"), F.col("grp").alias("b"))
    # Each group is first tried with the one group that leads most of its tokens.
    nearest = (entries.groupBy("grp", "first").agg(F.count("*").alias("votes"), F.min("need").alias("need")).filter("grp <> first AND votes >= 0.75 * (need - 1)")
               .groupBy("grp").agg(F.max_by("first", F.struct("votes", -F.col("first"))).alias("asked")).checkpoint())
    askers = nearest.select(F.col("grp").alias("id"), F.bitwise_not("asked").alias("family"))  # all that try one leader
    leaders = nearest.select(F.col("asked").alias("id"), F.col("asked").alias("family")).distinct()
    tried = links_between(leaders.select(F.bitwise_not("family").alias("asking"), F.col("family").alias("asked")), askers.unionAll(leaders), members, rows)
    links = inner.unionAll(tried).checkpoint()
    # Groups with too few shared tokens can't be similar to any other group; a partner may be a quarter smaller.
    open_ = entries.groupBy("grp").agg(F.count("*").alias("n"), F.min("need").alias("need")).filter("n >= 0.75 * (need - 1)").select("grp")
    wanted = members.join(open_, "grp", "left_semi").select("id").distinct().checkpoint()
    families = (wanted.join(components.connected(links).toDF("id", "component"), "id", "left")
                .select("id", F.coalesce("component", "id").alias("family")).checkpoint())
    clusters = components.connected(overlapping(entries, families, members), "asking", "asked").toDF("family", "cluster")
    links = links.unionAll(links_within(clusters, families, members, rows)).checkpoint()
    final = components.connected(links)
    return (members.join(final.toDF("id", "component"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("n_tokens").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are similar, directly or through others."""
    return link_similar(load(spark, data_dir, "documents"))
