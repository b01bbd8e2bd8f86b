"""Flattening a nested title catalog: each title's seasons, formats, items and files as
rows, with the title's names, tags, date and an HTML outline of its downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CATALOG_SCHEMA = (
    "data struct<info: struct<area: string, year: string, channel_cn: string, expire: long>, "
    "list: array<struct<season_cn: string, formats: array<string>, "
    "items: map<string, array<struct<name: string, size: string, "
    "files: array<struct<address: string, passwd: string, way_cn: string>>>>>>>>")


def escaped(c: Column) -> Column:
    """Text made safe for HTML; null becomes empty."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    for char, name in (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(char), F.lit(name))
    return text


def listed(entries: Column, entry) -> Column:
    """An HTML list with one item per array entry; empty without entries."""
    items = F.array_join(F.transform(entries, lambda x: F.concat(F.lit("<li>"), entry(x), F.lit("</li>"))), "")
    return F.when(F.size(entries) > 0, F.concat(F.lit("<ul>"), items, F.lit("</ul>"))).otherwise(F.lit(""))


def outline(seasons: Column) -> Column:
    """Seasons, formats, items and download links as nested lists, in catalog order."""
    def link(file: Column) -> Column:
        key = F.when(F.coalesce(file["passwd"], F.lit("")) != "", F.concat(F.lit(" <code>"), escaped(file["passwd"]), F.lit("</code>")))
        return F.concat(F.lit('<a href="'), escaped(file["address"]), F.lit('">'), escaped(file["way_cn"]), F.lit("</a>"), F.coalesce(key, F.lit("")))

    def item(entry: Column) -> Column:
        return F.concat(escaped(entry["name"]), F.lit(", "), escaped(entry["size"]), listed(entry["files"], link))

    def season(entry: Column) -> Column:
        return F.concat(escaped(entry["season_cn"]),
                        listed(entry["formats"], lambda f: F.concat(escaped(f), listed(F.try_element_at(entry["items"], f), item))))
    return listed(seasons, season)


def flatten_catalog(titles: DataFrame) -> DataFrame:
    """One row per file (or per item, format or season when the level below is empty).

    Input columns: cnname, enname, aliasname and data (the nested JSON document). The outline of
    a title stands on its first row alone, so that it isn't repeated for every file.
    """
    t = titles.withColumn("_d", F.from_json("data", CATALOG_SCHEMA).getField("data"))
    info = F.col("_d.info")
    titled = t.select(
        "_d", "cnname", "enname", "aliasname", F.concat_ws("-", "cnname", "enname").alias("title"),
        F.concat_ws(",", info.getField("channel_cn"), info.getField("area"), info.getField("year")).alias("tag"),
        F.date_format(F.timestamp_seconds(info.getField("expire")), "yyyy-MM-dd").alias("date"))
    seasons = titled.select("*", F.posexplode_outer("_d.list").alias("season_pos", "_s"))
    formats = seasons.select("*", F.posexplode_outer("_s.formats").alias("format_pos", "format"))
    items = formats.select("*", F.posexplode_outer(F.try_element_at("_s.items", F.col("format"))).alias("item_pos", "_i"))
    files = items.select("*", F.posexplode_outer("_i.files").alias("file_pos", "_f"))
    positions = ["season_pos", "format_pos", "item_pos", "file_pos"]
    first = F.greatest(F.lit(0), *positions) == 0
    return files.select(
        "title", "cnname", "enname", "aliasname", "tag", "date", F.when(first, outline(F.col("_d.list"))).alias("outline"),
        F.col("_s.season_cn").alias("season"), "season_pos", "format", "format_pos", F.col("_i.name").alias("item_name"),
        F.col("_i.size").alias("item_size"), "item_pos", F.col("_f.address").alias("address"), F.col("_f.passwd").alias("passwd"),
        F.col("_f.way_cn").alias("way"), "file_pos")
