"""Shop order jobs over `order_changes`: change-data envelopes of the `ordermain`
(header) and `orderdetail` (line) tables, whose row values are all quoted strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import local_to_utc
from eventide.operators.joins import latest_per_key
from eventide.operators.ordering import arrival_buckets, max_before
from eventide.sources.messages import decode_envelopes
from eventide.sources.tables import load

HEADER = "ordermain"
LINE = "orderdetail"


def change_rows(envelopes: DataFrame, types=("INSERT", "UPDATE"), extra: tuple = ()) -> DataFrame:
    """One row per element of `data`, tagged with table, type, es, envelope id and position."""
    e = envelopes.filter(F.col("type").isin(*types) & F.col("data").isNotNull())
    return e.select("topic_partition", "kafka_offset", "kafka_time", "table", "type", "es", *extra,
                    F.col("id").alias("envelope_id"), F.posexplode("data").alias("pos", "_row"))


def _get(key: str, typ: str | None = None):
    v = F.col("_row").getItem(key)
    return F.expr(f"try_cast(_row['{key}'] as {typ})") if typ else v


def header_columns():
    return [_get("oid", "bigint").alias("oid"), local_to_utc(_get("create_time")).alias("create_time"),
            _get("total_money", "double").alias("total_money"), _get("status", "int").alias("status"),
            local_to_utc(_get("update_time")).alias("update_time"), _get("uid", "bigint").alias("uid"),
            _get("province").alias("province"), _get("city").alias("city")]


def line_columns():
    return [_get("id", "bigint").alias("line_id"), _get("order_id", "bigint").alias("order_id"),
            _get("sku", "bigint").alias("sku"), _get("categoryName").alias("category_name"),
            _get("money", "double").alias("money"), _get("amount", "int").alias("amount")]


def _window_start_ms(c: str = "es", size_ms: int = 5000):
    return (F.floor(F.col(c) / size_ms) * size_ms).cast("long")


def order_lines_with_headers_frame(changes: DataFrame, size_ms: int = 5000) -> DataFrame:
    return order_lines_join(change_rows(decode_envelopes(changes)), size_ms)


def order_lines_join(rows: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Left join of line rows to header rows of the same order and window (from change_rows)."""
    lines = rows.filter(F.col("table") == LINE).select(
        *line_columns(), F.col("type").alias("line_type"), _window_start_ms("es", size_ms).alias("_w"))
    headers = rows.filter(F.col("table") == HEADER).select(
        _get("oid", "bigint").alias("oid"), _get("total_money", "double").alias("total_money"),
        _get("status", "int").alias("status"), _get("province").alias("province"), _get("city").alias("city"),
        _window_start_ms("es", size_ms).alias("_hw"))
    j = lines.join(headers, (lines["order_id"] == headers["oid"]) & (lines["_w"] == headers["_hw"]), "left")
    return j.select("line_id", "order_id", "sku", "category_name", "money", "amount", "line_type",
                    F.timestamp_millis("_w").alias("window_start"), "oid", "total_money", "status", "province", "city")


def order_lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines left-joined to their headers in the same 5-second window."""
    return order_lines_with_headers_frame(load(spark, data_dir, "order_changes"))


ENVELOPE_ROWS_SQL = """
m as (select distinct on (topic_partition, kafka_offset) * from order_changes),
e as (select topic_partition, kafka_offset, kafka_time, case when json_valid(value) then value end js from m),
env as (select *, js->>'$.type' type, js->>'$.table' tbl, (js->>'$.es')::bigint es, (js->>'$.id')::bigint envelope_id
        from e where js is not null and json_type(js) = 'OBJECT'),
r as (select env.*, u.pos - 1 pos, u.elem from env,
        lateral (select generate_subscripts(js->'$.data[*]', 1) pos, unnest(js->'$.data[*]') elem) u
      where type in ('INSERT', 'UPDATE', 'DELETE')),
lines as (select try_cast(elem->>'$.id' as bigint) line_id, try_cast(elem->>'$.order_id' as bigint) order_id,
            try_cast(elem->>'$.sku' as bigint) sku, elem->>'$.categoryName' category_name,
            try_cast(elem->>'$.money' as double) money, try_cast(elem->>'$.amount' as integer) amount,
            type line_type, es // 5000 * 5000 w, topic_partition, kafka_offset, kafka_time, pos
          from r where tbl = 'orderdetail' and type in ('INSERT', 'UPDATE')),
heads as (select try_cast(elem->>'$.oid' as bigint) oid, try_cast(elem->>'$.total_money' as double) total_money,
            try_cast(elem->>'$.status' as integer) status, elem->>'$.province' province, elem->>'$.city' city,
            try_cast(elem->>'$.uid' as bigint) uid,
            case when regexp_matches(elem->>'$.create_time', '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
                 then try_strptime(elem->>'$.create_time', '%Y-%m-%d %H:%M:%S') - interval 8 hour end create_time,
            case when regexp_matches(elem->>'$.update_time', '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
                 then try_strptime(elem->>'$.update_time', '%Y-%m-%d %H:%M:%S') - interval 8 hour end update_time,
            type, es, envelope_id, pos, es // 5000 * 5000 w
          from r where tbl = 'ordermain')
"""

ORDER_LINES_WITH_HEADERS_SQL = "with " + ENVELOPE_ROWS_SQL + """
select line_id, order_id, sku, category_name, money, amount, line_type, epoch_ms(lines.w) window_start,
       oid, total_money, status, province, city
from lines left join (select * from heads where type in ('INSERT', 'UPDATE')) h
  on lines.order_id = h.oid and lines.w = h.w
"""


def order_state_frame(changes: DataFrame) -> DataFrame:
    """Current order headers: per oid the latest change (es, envelope id, position); deletes remove."""
    rows = change_rows(decode_envelopes(changes), ("INSERT", "UPDATE", "DELETE")).filter(F.col("table") == HEADER)
    typed = rows.select(*header_columns(), "type", "es", "envelope_id", "pos")
    cols = ["create_time", "total_money", "status", "update_time", "uid", "province", "city", "type"]
    latest = latest_per_key(typed.filter(F.col("oid").isNotNull()), ["oid"], ["es", "envelope_id", "pos"], cols)
    return latest.filter(F.col("type") != "DELETE").drop("type")


def order_statuses_frame(changes: DataFrame) -> DataFrame:
    """Status and type of the latest change per order whose number is written in digits alone."""
    rows = change_rows(decode_envelopes(changes), ("INSERT", "UPDATE", "DELETE")).filter(
        (F.col("table") == HEADER) & _get("oid").rlike("^[0-9]+$"))
    typed = rows.select(_get("oid", "bigint").alias("oid"), _get("status", "bigint").alias("status"), "type", "es", "envelope_id", "pos")
    return latest_per_key(typed.filter(F.col("oid").isNotNull()), ["oid"], ["es", "envelope_id", "pos"], ["status", "type"])


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order header table rebuilt from change envelopes, last change winning."""
    return order_state_frame(load(spark, data_dir, "order_changes"))


ORDER_STATE_SQL = """,
st as (select oid, arg_max(struct_pack(create_time, total_money, status, update_time, uid, province, city, type),
                           (es, envelope_id, pos)) v
       from heads where oid is not null group by oid)
"""

ORDER_STATE_UPSERT_SQL = "with " + ENVELOPE_ROWS_SQL + ORDER_STATE_SQL + """
select oid, v.create_time, v.total_money, v.status, v.update_time, v.uid, v.province, v.city
from st where v.type <> 'DELETE'
"""


def order_province_totals_frame(changes: DataFrame) -> DataFrame:
    st = order_state_frame(changes)
    return st.groupBy("province").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("status") == 2).alias("paid_count"),
        F.coalesce(F.sum("total_money"), F.lit(0.0)).alias("total_money"))


def order_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, paid orders and order value per province over the current order state."""
    return order_province_totals_frame(load(spark, data_dir, "order_changes"))


ORDER_PROVINCE_TOTALS_SQL = "with " + ENVELOPE_ROWS_SQL + ORDER_STATE_SQL + """
select v.province province, count(*) order_count, count(*) filter (where v.status = 2) paid_count,
       coalesce(sum(v.total_money), 0.0) total_money
from st where v.type <> 'DELETE' group by 1
"""


def order_lines_with_header_fallback_frame(changes: DataFrame, size_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """Window join of lines to headers; late or unmatched lines take the header from the
    order's latest stored state (the snapshot), else nulls.

    A line is late when its window end <= (largest es among envelopes that arrived
    strictly before its own) - delay; the arrival-order maximum is computed in two levels
    (ordering.max_before) so no single task sees the whole stream.
    """
    env = decode_envelopes(changes)
    arrival = [F.asc("kafka_time"), F.asc("topic_partition"), F.asc("kafka_offset")]
    seen = max_before(env.filter(F.col("es").isNotNull()), "es", arrival, arrival_buckets(), "_seen_max")
    return fallback_join(change_rows(seen, extra=("_seen_max",)), size_ms, delay_ms)


def fallback_join(rows: DataFrame, size_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """The line-header join with snapshot fallback over change rows that carry `_seen_max`
    (the largest event time that had arrived before their envelope)."""
    lines = rows.filter(F.col("table") == LINE).select(
        "topic_partition", "kafka_offset", "pos",
        _get("id", "bigint").alias("line_id"), _get("order_id", "bigint").alias("order_id"),
        _window_start_ms("es", size_ms).alias("_w"), "_seen_max")
    lines = lines.withColumn("is_late", F.coalesce(F.col("_w") + size_ms <= F.col("_seen_max") - delay_ms, F.lit(False)))
    headers = rows.filter(F.col("table") == HEADER).select(
        _get("oid", "bigint").alias("oid"), _get("total_money", "double").alias("total_money"),
        _get("status", "int").alias("status"), _get("province").alias("province"),
        _window_start_ms("es", size_ms).alias("_hw"), "es", "envelope_id")
    window = F.when(~F.col("is_late"), F.col("_w"))
    joined = lines.withColumn("_w", window).join(headers, (F.col("order_id") == F.col("oid")) & (F.col("_w") == F.col("_hw")), "left")
    # Lines with no same-window header, and late lines, fall back to the snapshot.
    fields = ["oid", "total_money", "status", "province"]
    snapshot = latest_per_key(headers.filter(F.col("oid").isNotNull()), ["oid"], ["es", "envelope_id"], fields[1:])
    both = joined.join(snapshot.select(F.col("oid").alias("_known"), F.struct(*fields).alias("_latest")),
                       (F.col("order_id") == F.col("_known")) & F.col("oid").isNull(), "left")
    source = F.when(F.col("oid").isNotNull(), "window").when(F.col("_known").isNotNull(), "snapshot").otherwise("none")
    return both.select("line_id", "order_id", "is_late", source.alias("header_source"),
                       *[F.when(F.col("oid").isNotNull(), F.col(c)).otherwise(F.col(f"_latest.{c}")).alias(c) for c in fields])


def order_lines_with_header_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their header from the same window, or from the latest stored state."""
    return order_lines_with_header_fallback_frame(load(spark, data_dir, "order_changes"))


ORDER_LINES_WITH_HEADER_FALLBACK_SQL = "with " + ENVELOPE_ROWS_SQL + """,
seen as (select topic_partition, kafka_offset, max(es) over (order by kafka_time, topic_partition, kafka_offset
           rows between unbounded preceding and 1 preceding) seen_max from env where es is not null),
l as (select lines.*, coalesce(lines.w + 5000 <= seen_max - 2000, false) is_late
      from lines join seen using (topic_partition, kafka_offset)),
hw as (select * from heads where type in ('INSERT', 'UPDATE')),
win as (select l.topic_partition, l.kafka_offset, l.pos, line_id, order_id, is_late, 'window' header_source,
          oid, total_money, status, province
        from l join hw on l.order_id = hw.oid and l.w = hw.w where not is_late),
snap as (select oid, arg_max(struct_pack(total_money, status, province), (es, envelope_id)) v
         from hw where oid is not null group by oid)
select line_id, order_id, is_late, header_source, oid, total_money, status, province from win
union all
select line_id, order_id, is_late, case when snap.oid is not null then 'snapshot' else 'none' end,
       snap.oid, v.total_money, v.status, v.province
from l left join snap on l.order_id = snap.oid
where not exists (select 1 from win where win.topic_partition = l.topic_partition and win.kafka_offset = l.kafka_offset
                  and win.pos = l.pos)
"""
