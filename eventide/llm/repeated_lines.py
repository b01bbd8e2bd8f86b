"""Passages of whole lines that repeat across documents, found by windows of lines.

From each line on, and up to each line, the fewest lines that hold enough text make a window. A
passage that repeats is the union of the windows inside it, however short its lines are, and each of
these windows repeats too. Windows are compared by MD5, and the lines of all but the first occurrence
are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.tables import load

#: Passages of fewer bytes are too short to call their repetition a copy.
MIN_BYTES = 100
#: Most windows have no more lines than this; only for the others are more lines looked at.
FEW_LINES = 4


def _window(near: str, found: str) -> str:
    """SQL for the fewest lines at line i that hold MIN_BYTES. near: up to {0} line sizes, from line i on; found: the result, from a.n lines of a.bytes."""
    grown = "if(a.bytes > {1}, a, named_struct('bytes', a.bytes + size, 'n', a.n + 1))"
    one = f"aggregate({near}, named_struct('bytes', 0L, 'n', 0), (a, size) -> {grown}, a -> if(a.bytes > {{1}}, {found}, null))"
    # Every line counts its line feed, so that MIN_BYTES + 1 lines are always enough.
    return f"coalesce({one.format(FEW_LINES, MIN_BYTES)}, {one.format(MIN_BYTES + 1, MIN_BYTES)})"


AHEAD = _window("slice(sizes, i, {0})", "named_struct('start', i, 'end', i + a.n - 1)")
BACK = _window("reverse(slice(sizes, greatest(1, i - {0} + 1), least(i, {0})))", "named_struct('start', i - a.n + 1, 'end', i, 'bytes', a.bytes)")
#: A window that is also enough without its last line isn't among those ahead of a line.
WINDOWS = f"""concat(filter(transform(sequence(1, size(sizes)), i -> {AHEAD}), w -> w IS NOT NULL),
    transform(filter(transform(sequence(1, size(sizes)), i -> {BACK}), w -> w.bytes - sizes[w.end - 1] > {MIN_BYTES}),
              w -> named_struct('start', w.start, 'end', w.end)))"""
HASHED = "transform(windows, w -> named_struct('start', w.start, 'end', w.end, 'hash', unhex(md5(array_join(slice(lines, w.start, w.end - w.start + 1), '\n')))))"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with repeated passages cut out of the text, under `doc`; beside
    it the bytes and lines of the text as it was (n_bytes, n_lines) and the lines removed (n_removed).

    The first occurrence stays: in the smallest identifier, a missing one last, then at the earliest
    line. Rows equal in identifier and text are one document here and are cut alike. A text that
    loses all its lines becomes empty; null stays null. Other columns may have any names.
    """
    text = F.coalesce(F.col(f"doc.`{text_col}`"), F.lit(""))
    key = F.col(f"doc.`{id_col}`")
    once = lambda value: F.explode(F.array(value))  # computed once per row, however often it is read
    keyed = (docs.select(F.struct("*").alias("doc"))
             .withColumns({"id": key, "key": F.unhex(F.md5(F.concat(F.coalesce(key.cast("string"), F.lit("\0")), F.lit("\n"), text).cast("binary")))}))
    places = (keyed.select("id", "key", once(F.split(text, "\n", -1)).alias("lines"))
              .select("id", "key", "lines", once(F.transform("lines", lambda x: F.octet_length(x) + 1)).alias("sizes"))
              .select("id", "key", "lines", once(F.expr(WINDOWS)).alias("windows"))
              .select("id", "key", F.explode(F.expr(HASHED)).alias("w")).select("id", "key", "w.*"))
    repeated = (places.groupBy("hash")
                .agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "start", "key", "end")).alias("first"))
                .filter("n > 1").select("hash", F.col("first.key").alias("first_key"), F.col("first.end").alias("first_end")))
    # A copy that overlaps the first occurrence would take lines from it.
    first = (F.col("key") == F.col("first_key")) & (F.col("start") <= F.col("first_end"))
    copies = places.join(repeated, "hash").filter(~first).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("copies"))
    gone = F.expr("array_distinct(flatten(transform(copies, c -> sequence(c.start, c.end))))")
    stays = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.coalesce(gone, F.array().cast("array<int>")))
    return (keyed.join(copies, "key", "left").select("doc", "copies", once(F.split(text, "\n", -1)).alias("lines"))
            .select("doc", "lines", once(stays).alias("stays"))
            .select("doc", F.size("lines").alias("n_lines"), F.size("stays").alias("n_kept"),
                    once(F.array_join(F.expr("transform(stays, k -> lines[k - 1])"), "\n")).alias("left"))
            .select(F.col("doc").withField(f"`{text_col}`", F.when(F.col(f"doc.`{text_col}`").isNotNull(), F.col("left"))).alias("doc"),
                    F.octet_length(text).alias("n_bytes"), "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_removed")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the passages that they repeat from others."""
    found = remove_repeated_passages(load(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_removed", (F.col("n_removed") > 0).alias("repeats"), "doc.text")
