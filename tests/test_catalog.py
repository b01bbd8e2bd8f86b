"""Catalog flattening on a made-up nested document."""

import json

from eventide.plans.catalog import flatten_catalog


def test_equal_titles_keep_their_own_outline(spark):
    doc = json.dumps({"data": {"list": [{"season_cn": "<S>"}]}})  # made up, with markup in a name
    out = flatten_catalog(spark.createDataFrame([("a", "b", "c", doc)] * 2, "cnname string, enname string, aliasname string, data string"))
    assert [r.outline for r in out.collect()] == ["<ul><li>&lt;S></li></ul>"] * 2


def test_flatten_catalog(spark):
    doc = {"data": {"info": {"area": "US", "year": "2020", "channel_cn": "tv", "expire": 1700000000},
                    "list": [{"season_cn": "S1", "formats": ["HD", "SD"],
                              "items": {"HD": [{"name": "e1", "size": "1G",
                                                "files": [{"address": "u1", "passwd": "p", "way_cn": "web"},
                                                          {"address": "u2", "passwd": "", "way_cn": ""}]}],
                                        "SD": []}},
                             {"season_cn": "S2", "formats": [], "items": {}}]}}
    rows = [("名", "Name", "alias", json.dumps(doc)), ("空", "Empty", None, json.dumps({"data": {"info": {}}}))]
    df = spark.createDataFrame(rows, "cnname string, enname string, aliasname string, data string")
    out = flatten_catalog(df).collect()
    named = [r for r in out if r.title == "名-Name"]
    assert sorted((r.season, r.format, r.item_name, r.address) for r in named) == [
        ("S1", "HD", "e1", "u1"), ("S1", "HD", "e1", "u2"), ("S1", "SD", None, None), ("S2", None, None, None)]
    r = named[0]
    assert r.tag == "tv,US,2020" and r.date == "2023-11-14"
    assert [r.outline for r in named if r.outline] == [
        '<ul><li>S1<ul><li>HD<ul><li>e1, 1G<ul><li><a href="u1">web</a> <code>p</code></li><li><a href="u2"></a></li></ul></li></ul></li>'
        '<li>SD</li></ul></li><li>S2</li></ul>']
    empty = [r for r in out if r.title == "空-Empty"]
    assert len(empty) == 1 and empty[0].date is None and empty[0].season is None
