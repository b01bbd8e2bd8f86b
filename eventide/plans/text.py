"""Text jobs over `documents` (and `benchmark`): word counts, rankings, configured SQL,
lateral splitting and symbol cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.text import clean_text as cleaned_text, java_split, printable_ascii, split_tokens
from eventide.operators.ordering import global_row_number
from eventide.sources.tables import load

SINGLE_SPACE = " "


def lower_tokens(docs: DataFrame, col: str = "text") -> DataFrame:
    """One row per token of the lower-cased text, split at runs of white space."""
    return docs.select(F.explode(split_tokens(F.lower(F.col(col)))).alias("word"))


def word_counts_frame(docs: DataFrame) -> DataFrame:
    return lower_tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased token over all document text."""
    return word_counts_frame(load(spark, data_dir, "documents"))


WORD_COUNTS_SQL = """
with t as (select unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f]+')) word from documents)
select word, count(*) occurrences from t where word <> '' group by word
"""


def frequent_words_frame(docs: DataFrame, minimum: int = 2) -> DataFrame:
    counts = lower_tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return counts.filter(F.col("total") >= minimum).orderBy(F.desc("total"), F.asc("word"))


def frequent_words(spark: SparkSession, data_dir: str, minimum: int = 2) -> DataFrame:
    """Words whose total count reaches the minimum, by total descending."""
    return frequent_words_frame(load(spark, data_dir, "documents"), minimum)


FREQUENT_WORDS_SQL = """
with t as (select unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f]+')) word from documents)
select word, count(*) total from t where word <> '' group by word having count(*) >= 2
"""


def ascii_tokens(texts: DataFrame, sep_regex: str) -> DataFrame:
    return texts.select(F.explode(split_tokens(printable_ascii(F.col("text")), sep_regex)).alias("token"))


def top_words_frame(docs: DataFrame, bench: DataFrame, k: int = 20) -> DataFrame:
    texts = docs.select("text").unionByName(bench.select("text"))
    counts = ascii_tokens(texts, SINGLE_SPACE).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(k)
    # At most k rows remain, so numbering them in one window partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token")))
    return top.select(rank.cast("int").alias("rank"), "token", "occurrences")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent printable-ASCII tokens over documents and benchmark texts."""
    return top_words_frame(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), k)


TOP_WORDS_SQL = """
with x as (select text from documents union all select text from benchmark),
t as (select unnest(string_split(regexp_replace(text, '[^\\x20-\\x7E]', ' ', 'g'), ' ')) token from x),
c as (select token, count(*) occurrences from t where token <> '' group by token)
select row_number() over (order by occurrences desc, token)::integer rank, token, occurrences from c
order by occurrences desc, token limit 20
"""


def word_frequency_ranking_frame(docs: DataFrame) -> DataFrame:
    """Every token ranked by count, descending, ties by token.

    The global ranking is numbered in two levels over buckets of (count, first four
    characters), so that words seen once are spread too.
    """
    counts = ascii_tokens(docs, r"[ \t\n\r\f]+").groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    buckets = [("_occ", F.col("occurrences"), False), ("_first", F.substring("token", 1, 4), True)]
    ranked = global_row_number(counts, [F.desc("occurrences"), F.asc("token")], buckets, "rank")
    return ranked.select("rank", "occurrences", "token")


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete token frequency table, ranked (written as a text report sorted by rank)."""
    return word_frequency_ranking_frame(load(spark, data_dir, "documents"))


WORD_FREQUENCY_RANKING_SQL = """
with t as (select unnest(regexp_split_to_array(regexp_replace(text, '[^\\x20-\\x7E]', ' ', 'g'), '[ \\t\\n\\r\\f]+'))
             token from documents),
c as (select token, count(*) occurrences from t where token <> '' group by token)
select row_number() over (order by occurrences desc, token) rank, occurrences, token from c
"""

WORD_COUNT_QUERY = ("select word, sum(counts) as counts from word_count group by word "
                    "having sum(counts) >= 2 order by counts desc")


def run_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register `df` under a configured view name and run a configured query in Spark SQL."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def configured_sql_frame(docs: DataFrame, view: str = "word_count", sql: str = WORD_COUNT_QUERY) -> DataFrame:
    rows = docs.select(F.explode(split_tokens(F.col("text"), SINGLE_SPACE)).alias("word")) \
        .withColumn("counts", F.lit(1).cast("int"))
    return run_sql(rows, view, sql)


def configured_sql(spark: SparkSession, data_dir: str, view: str = "word_count", sql: str = WORD_COUNT_QUERY) -> DataFrame:
    """A configured query over documents' words registered under a configured view name."""
    return configured_sql_frame(load(spark, data_dir, "documents"), view, sql)


CONFIGURED_SQL_SQL = """
with t as (select unnest(string_split(text, ' ')) word from documents)
select word, count(*) counts from t where word <> '' group by word having count(*) >= 2
"""


def live_word_totals_frame(docs: DataFrame) -> DataFrame:
    words = docs.select(F.explode(split_tokens(F.col("text"), SINGLE_SPACE)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def live_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals (the state a replace-or-insert document store converges to)."""
    return live_word_totals_frame(load(spark, data_dir, "documents"))


LIVE_WORD_TOTALS_SQL = CONFIGURED_SQL_SQL.replace(" having count(*) >= 2", "")


def split_to_rows_frame(docs: DataFrame, sep: str = ",") -> DataFrame:
    d = docs.filter(F.col("text").isNotNull())
    return d.select("doc_id", "lang", F.posexplode(java_split(F.col("text"), sep)).alias("position", "piece")) \
        .withColumn("position", F.col("position").cast("int"))


def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated piece of each document, laterally joined to it."""
    return split_to_rows_frame(load(spark, data_dir, "documents"))


def clean_text_frame(docs: DataFrame) -> DataFrame:
    cleaned = cleaned_text(F.col("text"))
    return docs.select("doc_id", cleaned.alias("cleaned"),
                       (F.length("text") - F.length(cleaned)).cast("long").alias("removed"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with control characters, symbols and non-BMP characters removed."""
    return clean_text_frame(load(spark, data_dir, "documents"))


def per_batch_counts_frame(docs: DataFrame, batch: F.Column) -> DataFrame:
    """Word counts of each batch alone: no state is carried between batches."""
    words = docs.select(batch.alias("batch_id"), F.explode(split_tokens(F.col("text"), SINGLE_SPACE)).alias("word"))
    return words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("counts"))


def per_batch_counts(spark: SparkSession, data_dir: str, batch_rows: int = 1000) -> DataFrame:
    """Word counts per arrival batch, documents arriving in doc_id order `batch_rows` ids at a time."""
    return per_batch_counts_frame(load(spark, data_dir, "documents"),
                                  F.floor(F.col("doc_id") / batch_rows).cast("long"))
