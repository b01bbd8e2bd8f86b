"""Enrichment, backfill, ranking and balance jobs over the order warehouse tables
(lineitem, orders, customer, part, supplier, nation, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.operators.joins import backfill, backfill_by_substring, lookup_one
from eventide.sources.tables import load

# Category of a part by a word in its name: pattern word -> category.
PART_CATEGORY_PATTERNS = {
    "hot": "heat", "cold": "cool", "old": "legacy", "ring": "fastener",
    "bolt": "fastener", "rod": "bar", "plate": "sheet", "gear": "drive",
}


def gift_top_hosts_frame(orders: DataFrame, customer: DataFrame, nation: DataFrame, n: int = 3, parts: int = 64) -> DataFrame:
    """Hosts joined to their summed gift value (summed before the join), top n per area
    as one 'id:total' string."""
    totals = orders.groupBy("o_custkey").agg(
        F.round(F.sum(F.col("o_totalprice").cast("decimal(20,4)")), 2).cast("decimal(20,2)").alias("total"))
    hosts = customer.select("c_custkey", "c_nationkey").join(totals, customer["c_custkey"] == totals["o_custkey"])
    areas = nation.select(F.col("n_nationkey"), F.col("n_name").alias("area"))
    placed = hosts.join(areas, hosts["c_nationkey"] == areas["n_nationkey"], "left")
    # Each part of an area names its own best; of these few, the area keeps the best.
    part = Window.partitionBy("area", F.pmod(F.xxhash64("c_custkey"), F.lit(parts)))
    best = placed.select("area", "c_custkey", "total", F.count("*").over(part).alias("hosts"),
                         F.row_number().over(part.orderBy(F.desc("total"), "c_custkey")).alias("rank")).filter(F.col("rank") <= n)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("below"), "c_custkey", "total")))
    entry = lambda host: F.concat(host["c_custkey"].cast("string"), F.lit(":"), host["total"].cast("string"))
    return best.groupBy("area").agg(F.sum(F.when(F.col("rank") == 1, F.col("hosts"))).alias("hosts"),
                                    F.array_join(F.transform(F.slice(ordered, 1, n), entry), ",").alias("top_hosts"))


def gift_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three hosts per area by summed gift value, as 'id:total' lists."""
    return gift_top_hosts_frame(load(spark, data_dir, "orders"), load(spark, data_dir, "customer"),
                                load(spark, data_dir, "nation"))


GIFT_TOP_HOSTS_SQL = """
with t as (select o_custkey, round(sum(o_totalprice::decimal(20,4)), 2)::decimal(20,2) total from orders group by 1),
h as (select c_custkey, n_name area, total from customer join t on c_custkey = o_custkey
      left join nation on c_nationkey = n_nationkey),
r as (select *, row_number() over (partition by area order by total desc, c_custkey) rk from h)
select area, count(*) hosts,
  string_agg(case when rk <= 3 then c_custkey::varchar || ':' || total::varchar end, ',' order by rk) top_hosts
from r group by area
"""


def order_customer_lookup_frame(orders: DataFrame, customer: DataFrame) -> DataFrame:
    out = lookup_one(orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"), customer,
                     "o_custkey", "c_custkey", ["c_name", "c_mktsegment"], ["c_acctbal", "c_name"],
                     fill={"c_name": "unknown"})
    return out.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "c_name", "c_mktsegment")


def order_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name and segment, exactly one output per order."""
    return order_customer_lookup_frame(load(spark, data_dir, "orders"), load(spark, data_dir, "customer"))


ORDER_CUSTOMER_LOOKUP_SQL = """
with c as (select c_custkey, arg_max(struct_pack(c_name, c_mktsegment), (c_acctbal, c_name)) v from customer group by 1)
select o_orderkey, o_custkey, o_totalprice, o_orderdate, coalesce(v.c_name, 'unknown') c_name, v.c_mktsegment
from orders left join c on o_custkey = c_custkey
"""


def lineitem_star_enrichment_frame(lineitem, orders, customer, part, supplier, nation, region) -> DataFrame:
    """A chain of left joins; the small nation and region dimensions are broadcast after a
    size check, the large ones are shuffle joins sized by adaptive execution."""
    geo = nation.join(region, nation["n_regionkey"] == region["r_regionkey"],
                                           "left").select("n_nationkey", "n_name", "r_name")
    cgeo = geo.select(F.col("n_nationkey").alias("_cn"), F.col("n_name").alias("customer_nation"),
                      F.col("r_name").alias("customer_region"))
    sgeo = geo.select(F.col("n_nationkey").alias("_sn"), F.col("n_name").alias("supplier_nation"),
                      F.col("r_name").alias("supplier_region"))
    li = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
    o = orders.select("o_orderkey", "o_orderdate", "o_custkey")
    c = customer.select("c_custkey", "c_name", "c_nationkey")
    p = part.filter(F.col("p_size") > 0).select("p_partkey", "p_name")
    s = supplier.select("s_suppkey", "s_name", "s_nationkey")
    j = (li.join(o, li["l_orderkey"] == o["o_orderkey"], "left")
         .join(c, F.col("o_custkey") == c["c_custkey"], "left")
         .join(cgeo, F.col("c_nationkey") == cgeo["_cn"], "left")
         .join(p, F.col("l_partkey") == p["p_partkey"], "left")
         .join(s, F.col("l_suppkey") == s["s_suppkey"], "left")
         .join(sgeo, F.col("s_nationkey") == sgeo["_sn"], "left"))
    return j.select("l_orderkey", "l_linenumber", "o_orderdate", "c_name", "customer_nation", "customer_region",
                    "p_name", "s_name", "supplier_nation", "supplier_region",
                    (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_price"))


def lineitem_star_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line item with its order, customer, part, supplier, nations and regions."""
    t = {n: load(spark, data_dir, n) for n in ("lineitem", "orders", "customer", "part", "supplier", "nation", "region")}
    return lineitem_star_enrichment_frame(t["lineitem"], t["orders"], t["customer"], t["part"], t["supplier"],
                                          t["nation"], t["region"])


LINEITEM_STAR_ENRICHMENT_SQL = """
with g as (select n_nationkey, n_name, r_name from nation left join region on n_regionkey = r_regionkey)
select l_orderkey, l_linenumber, o_orderdate, c_name, cg.n_name customer_nation, cg.r_name customer_region, p_name,
  s_name, sg.n_name supplier_nation, sg.r_name supplier_region, l_extendedprice * (1 - l_discount) net_price
from lineitem left join orders on l_orderkey = o_orderkey left join customer on o_custkey = c_custkey
left join g cg on c_nationkey = cg.n_nationkey left join part on l_partkey = p_partkey and p_size > 0
left join supplier on l_suppkey = s_suppkey left join g sg on s_nationkey = sg.n_nationkey
"""


def customer_nation_backfill_frame(customer: DataFrame, nation: DataFrame) -> DataFrame:
    out = backfill(customer, nation, "c_nationkey", "n_nationkey",
                   {"nation_name": "n_name", "region_key": "n_regionkey"}, clear_unmatched=True)
    return out.select("c_custkey", "c_name", "c_nationkey", "nation_name", "region_key")


def customer_nation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with nation name and region overwritten from the nation table by key."""
    return customer_nation_backfill_frame(load(spark, data_dir, "customer"), load(spark, data_dir, "nation"))


CUSTOMER_NATION_BACKFILL_SQL = """
select c_custkey, c_name, c_nationkey, n_name nation_name, n_regionkey region_key
from customer left join nation on c_nationkey = n_nationkey
"""


def part_category_by_substring_frame(part: DataFrame, patterns: dict[str, str] = PART_CATEGORY_PATTERNS) -> DataFrame:
    return backfill_by_substring(part.select("p_partkey", "p_name"), "p_name", patterns)


def part_category_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part category from the longest pattern word found in the part name."""
    return part_category_by_substring_frame(load(spark, data_dir, "part"))


PART_CATEGORY_BY_SUBSTRING_SQL = """
with p(pattern, category) as (values ('hot', 'heat'), ('cold', 'cool'), ('old', 'legacy'), ('ring', 'fastener'),
  ('bolt', 'fastener'), ('rod', 'bar'), ('plate', 'sheet'), ('gear', 'drive')),
m as (select p_partkey, p_name, pattern, category, row_number() over (partition by p_partkey, p_name
        order by length(pattern) desc, pattern) rn from part left join p on contains(p_name, pattern))
select p_partkey, p_name, pattern, category from m where rn = 1
"""


def customer_balances_frame(orders: DataFrame, cutoff: str = "1998-01-01") -> DataFrame:
    """Opening balance from history plus each streamed amount once, per account."""
    hist = F.col("o_orderdate") < F.to_timestamp(F.lit(cutoff))
    amounts = orders.select("o_custkey", F.when(hist, F.col("o_totalprice")).alias("_h"),
                            F.when(~F.coalesce(hist, F.lit(False)), F.col("o_totalprice")).alias("_s"))
    out = amounts.groupBy("o_custkey").agg(F.coalesce(F.sum("_h"), F.lit(0.0)).alias("opening"),
                                          F.coalesce(F.sum("_s"), F.lit(0.0)).alias("streamed"))
    return out.withColumn("balance", F.col("opening") + F.col("streamed"))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: opening balance (orders before 1998) plus later amounts."""
    return customer_balances_frame(load(spark, data_dir, "orders"))


CUSTOMER_BALANCES_SQL = """
select o_custkey, coalesce(sum(o_totalprice) filter (where o_orderdate < timestamp '1998-01-01'), 0.0) opening,
  coalesce(sum(o_totalprice) filter (where not coalesce(o_orderdate < timestamp '1998-01-01', false)), 0.0) streamed,
  opening + streamed balance
from orders group by 1
"""


def supplier_mean_quantity_frame(lineitem: DataFrame) -> DataFrame:
    q = F.col("l_quantity")
    out = lineitem.groupBy("l_suppkey").agg(F.count(q).alias("lines"), F.avg(q).alias("mean_quantity"),
                                            F.sum(q).alias("_sum"))
    trunc = F.when(F.col("lines") > 0, (F.col("_sum") / F.col("lines")).cast("long"))
    return out.select("l_suppkey", "lines", "mean_quantity", trunc.alias("truncated_mean"))


def supplier_mean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per supplier, as a true mean and as a truncated integer mean."""
    return supplier_mean_quantity_frame(load(spark, data_dir, "lineitem"))


SUPPLIER_MEAN_QUANTITY_SQL = """
select l_suppkey, count(l_quantity) lines, avg(l_quantity) mean_quantity,
  case when count(l_quantity) > 0 then trunc(sum(l_quantity) / count(l_quantity))::bigint end truncated_mean
from lineitem group by 1
"""
