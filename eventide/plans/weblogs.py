"""Web-server log jobs over `server_logs`, located through the `ip_ranges` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.ip import ipv4_to_number
from eventide.operators.joins import range_lookup
from eventide.operators.ordering import global_row_number, time_buckets
from eventide.operators.windows import window_aggregate
from eventide.sources.logs import access_requests, marker_requests, url_requests
from eventide.sources.tables import load

IP_RANGE_COLS = ["province", "city", "area_code"]

LOG_SQL = """
lo as (select distinct on (file_name, line_no) * from server_logs),
mk as (select *, substr(line, instr(line, '[Statistics Info]^') + 18) js,
         regexp_extract(line, '\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2})\\]', 1) lt
       from lo where instr(line, '[Statistics Info]^') > 0),
rq as (select *, case when lt <> '' then try_strptime(lt, '%Y-%m-%d %H:%M:%S') - interval 8 hour end log_time
       from mk where json_valid(js) and json_type(case when json_valid(js) then js end) = 'OBJECT'),
ur as (select * from rq where (js->>'$.url') is not null)
"""


def locate(df: DataFrame, ip_col: str, ranges: DataFrame, cols=IP_RANGE_COLS) -> DataFrame:
    """Add `ip_num` and the attributes of the range holding it (nulls on a miss)."""
    with_num = df.withColumn("ip_num", ipv4_to_number(ip_col))
    return range_lookup(with_num, "ip_num", ranges, "start_num", "end_num", cols)


def ip_locations_frame(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    lines = logs.filter(F.col("file_name").endswith("access.log"))
    with_ip = lines.withColumn("ip", F.substring_index("line", " ", 1))
    located = locate(with_ip, "ip", ranges)
    return located.select("file_name", "line_no", "ip", "ip_num", "province", "city", "area_code")


def ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, city and area code of every access line's client address."""
    return ip_locations_frame(load(spark, data_dir, "server_logs"), load(spark, data_dir, "ip_ranges"))


IP_NUM_SQL = """(case when regexp_matches({c}, '^\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}$') then
  (split_part({c}, '.', 1)::bigint % 256) * 16777216 + (split_part({c}, '.', 2)::bigint % 256) * 65536 +
  (split_part({c}, '.', 3)::bigint % 256) * 256 + (split_part({c}, '.', 4)::bigint % 256) end)"""

IP_LOCATIONS_SQL = "with " + LOG_SQL + """,
a as (select file_name, line_no, split_part(line, ' ', 1) ip from lo where suffix(file_name, 'access.log')),
n as (select *, """ + IP_NUM_SQL.format(c="ip") + """ ip_num from a)
select file_name, line_no, ip, ip_num, r.province, r.city, r.area_code
from n left join ip_ranges r on n.ip_num between r.start_num and r.end_num
"""


def access_counts_by_province_frame(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    req = access_requests(logs).filter("ok")
    located = locate(req, "host", ranges, ["province"])
    return located.groupBy("province").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("error_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_sum"),
        F.count_distinct("host").alias("distinct_hosts"))


def access_counts_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors, bytes and distinct clients per province of the client address."""
    return access_counts_by_province_frame(load(spark, data_dir, "server_logs"), load(spark, data_dir, "ip_ranges"))


ACCESS_SQL = """,
acc as (select file_name, line_no, string_split(line, ' ') f from lo where suffix(file_name, 'access.log')),
acc2 as (select *, len(f) n, try_strptime(f[4] || ' ' || f[5], '[%d/%b/%Y:%H:%M:%S %z]') t from acc),
ok as (select file_name, line_no, t::timestamp time, f[1] host, regexp_replace(f[6], '^"', '') method,
          case when n = 9 then regexp_replace(f[7], '"$', '') else f[7] end resource,
          case when n = 9 then '' else regexp_replace(f[8], '"$', '') end protocol,
          try_cast(f[n - 1] as integer) status, try_cast(f[n] as bigint) bytes
       from acc2 where n in (9, 10) and t is not null)
"""

ACCESS_COUNTS_BY_PROVINCE_SQL = "with " + LOG_SQL + ACCESS_SQL + """,
n as (select *, """ + IP_NUM_SQL.format(c="host") + """ ip_num from ok)
select r.province, count(*) requests, count(*) filter (where status >= 400) error_requests,
       coalesce(sum(bytes), 0)::bigint bytes_sum, count(distinct host) distinct_hosts
from n left join ip_ranges r on n.ip_num between r.start_num and r.end_num group by 1
"""


def access_log_etl_frame(logs: DataFrame) -> DataFrame:
    req = access_requests(logs).filter("ok")
    return req.select("file_name", "line_no", "time", "host", "method", "resource", "protocol", "status", "bytes")


def access_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common Log Format access lines as a typed request table (sorted by time on write)."""
    return access_log_etl_frame(load(spark, data_dir, "server_logs")).orderBy("time", "file_name", "line_no")


ACCESS_LOG_ETL_SQL = "with " + LOG_SQL + ACCESS_SQL + """
select file_name, line_no, time, host, method, resource, protocol, status, bytes from ok
"""


def rejected_access_lines(logs: DataFrame) -> DataFrame:
    """Count of access lines rejected as malformed."""
    return access_requests(logs).filter(~F.col("ok")).agg(F.count(F.lit(1)).alias("rejected"))


def _prefix(code: F.Column, n: int) -> F.Column:
    return F.when(F.length(code) >= n, F.substring(code, 1, n))


def area_code_levels_frame(ranges: DataFrame) -> DataFrame:
    c = F.col("area_code")
    return ranges.select("start_num", "area_code", _prefix(c, 2).alias("level1_code"),
                         _prefix(c, 4).alias("level2_code"), _prefix(c, 6).alias("level3_code"))


def area_code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, city and county prefixes of each range's six-digit area code."""
    return area_code_levels_frame(load(spark, data_dir, "ip_ranges"))


AREA_CODE_LEVELS_SQL = """
select start_num, area_code, case when length(area_code) >= 2 then substr(area_code, 1, 2) end level1_code,
  case when length(area_code) >= 4 then substr(area_code, 1, 4) end level2_code,
  case when length(area_code) >= 6 then substr(area_code, 1, 6) end level3_code
from ip_ranges
"""


def mixed_level_area_codes_frame(ranges: DataFrame, expand: str = "11") -> DataFrame:
    c = F.col("area_code")
    l1 = ranges.select(_prefix(c, 2).alias("code")).filter(F.col("code").isNotNull() & (F.col("code") != expand))
    l2 = ranges.select(_prefix(c, 4).alias("code")).filter(F.col("code").isNotNull()
                                                           & (F.substring("code", 1, 2) == expand))
    return (l1.withColumn("level", F.lit(1)).unionByName(l2.withColumn("level", F.lit(2)))).distinct()


def mixed_level_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level area codes, with one of them replaced by its second-level codes."""
    return mixed_level_area_codes_frame(load(spark, data_dir, "ip_ranges"))


MIXED_LEVEL_AREA_CODES_SQL = """
select substr(area_code, 1, 2) code, 1 level from ip_ranges where length(area_code) >= 2
  and substr(area_code, 1, 2) <> '11'
union
select substr(area_code, 1, 4), 2 from ip_ranges where length(area_code) >= 4 and substr(area_code, 1, 2) = '11'
"""


def app_request_table_frame(logs: DataFrame) -> DataFrame:
    r = url_requests(logs)
    return r.select("file_name", "line_no", "log_time", F.col("req.url").alias("url"),
                    F.col("req.method").alias("method"), F.col("req.ip").alias("ip"),
                    F.col("req.class_method").alias("class_method"), F.col("req.args").alias("args"),
                    F.col("req.userVO.id").alias("user_id"), F.col("req.userVO.username").alias("username"),
                    F.col("req.userVO.email").alias("email"), F.col("req.cookieMap").getItem("UA").alias("user_agent"))


def app_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request table from the JSON after the marker in application log lines."""
    return app_request_table_frame(load(spark, data_dir, "server_logs"))


APP_REQUEST_TABLE_SQL = "with " + LOG_SQL + """
select file_name, line_no, log_time, js->>'$.url' url, js->>'$.method' method, js->>'$.ip' ip,
  js->>'$.class_method' class_method, js->>'$.args' args, try_cast(js->>'$.userVO.id' as bigint) user_id,
  js->>'$.userVO.username' username, js->>'$.userVO.email' email, js->>'$.cookieMap.UA' user_agent
from ur
"""


def dropped_marker_lines(logs: DataFrame) -> DataFrame:
    """Number of marker lines without a decodable request with a url."""
    lines = logs.filter(F.instr("line", "[Statistics Info]^") > 0)
    kept = url_requests(logs).select("file_name", "line_no")
    return lines.join(kept, ["file_name", "line_no"], "left_anti").agg(F.count(F.lit(1)).alias("dropped"))


def request_leaderboards_frame(logs: DataFrame) -> DataFrame:
    """Four counters from one scan: each request explodes into its (board, member) pairs."""
    r = url_requests(logs)
    url = F.col("req.url")
    user = F.col("req.userVO.username")
    has_user = F.col("req.userVO").isNotNull()
    bot = F.coalesce(F.to_json(F.col("req.cookieMap")).contains("Googlebot"), F.lit(False))
    entries = F.array(
        F.struct(F.lit("URL_STT").alias("board"), url.alias("member"), F.lit(True).alias("on")),
        F.struct(F.lit("USER_STT").alias("board"), user.alias("member"), has_user.alias("on")),
        F.struct(F.lit("USER_ACTION_STT").alias("board"), F.concat(user, F.lit("_"), url).alias("member"),
                 has_user.alias("on")),
        F.struct(F.lit("GOOGLE_BOT_STT").alias("board"), F.concat(F.lit("G_BOT_"), url).alias("member"),
                 bot.alias("on")))
    pairs = r.select(F.inline(entries)).filter("on")
    return pairs.groupBy("board", "member").agg(F.count(F.lit(1)).alias("score"))


def request_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts by URL, user, user and URL, and crawler URL."""
    return request_leaderboards_frame(load(spark, data_dir, "server_logs"))


REQUEST_LEADERBOARDS_SQL = "with " + LOG_SQL + """,
e as (select 'URL_STT' board, js->>'$.url' member from ur
      union all select 'USER_STT', js->>'$.userVO.username' from ur where json_type(js, '$.userVO') = 'OBJECT'
      union all select 'USER_ACTION_STT', (js->>'$.userVO.username') || '_' || (js->>'$.url') from ur
        where json_type(js, '$.userVO') = 'OBJECT'
      union all select 'GOOGLE_BOT_STT', 'G_BOT_' || (js->>'$.url') from ur
        where contains((js->'$.cookieMap')::varchar, 'Googlebot'))
select board, member, count(*) score from e group by all
"""


def url_hit_counts_frame(logs: DataFrame) -> DataFrame:
    return url_requests(logs).groupBy(F.col("req.url").alias("url")).agg(F.count(F.lit(1)).alias("score"))


def url_hit_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count per URL (the state a keyed upsert target converges to)."""
    return url_hit_counts_frame(load(spark, data_dir, "server_logs"))


URL_HIT_COUNTS_UPSERT_SQL = "with " + LOG_SQL + """
select js->>'$.url' url, count(*) score from ur group by 1
"""


def daily_url_counts_frame(logs: DataFrame) -> DataFrame:
    r = url_requests(logs).withColumn("day", F.expr("try_cast(substring(local_time, 1, 10) as date)")).filter("day is not null")
    return r.groupBy("day", F.col("req.url").alias("url")) \
        .agg(F.count(F.lit(1)).alias("score"))


def daily_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count per URL per local day."""
    return daily_url_counts_frame(load(spark, data_dir, "server_logs"))


DAILY_URL_COUNTS_SQL = "with " + LOG_SQL + """
select substr(lt, 1, 10)::date "day", js->>'$.url' url, count(*) score from ur where lt <> '' group by all
"""


def url_count_time_series_frame(logs: DataFrame, metric: str = "metric") -> DataFrame:
    """Running request count per sanitised URL tag, one point per request; a popular URL
    is numbered in two levels over (tag, hour) buckets."""
    r = url_requests(logs).filter(F.col("log_time").isNotNull())
    tagged = r.withColumn("tag_type", F.translate(F.col("req.url"), ":%()", "----"))
    order = [F.asc("log_time"), F.asc("file_name"), F.asc("line_no")]
    numbered = global_row_number(tagged, order, time_buckets(F.col("log_time"), "hour"), "value",
                                 partition=["tag_type"])
    return numbered.select(F.lit(metric).alias("metric"), "tag_type", F.col("log_time").alias("ts"), "value",
                           "file_name", "line_no")


def url_count_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-series points of the running request count of each URL."""
    return url_count_time_series_frame(load(spark, data_dir, "server_logs"))


URL_COUNT_TIME_SERIES_SQL = "with " + LOG_SQL + """,
t as (select *, translate(js->>'$.url', ':%()', '----') tag from ur where log_time is not null)
select 'metric' metric, tag tag_type, log_time ts,
  row_number() over (partition by tag order by log_time, file_name, line_no)::bigint value, file_name, line_no
from t
"""


def keyword_window_counts_frame(logs: DataFrame, size: str = "5 seconds") -> DataFrame:
    r = marker_requests(logs).filter(F.col("req.args").startswith("kw=") & F.col("log_time").isNotNull())
    words = F.split(F.expr("substring(req.args, 4)"), "[,，]", -1)
    kw = r.select("log_time", F.explode(words).alias("keyword")).filter(F.col("keyword") != "") \
        .withColumn("keyword", F.lower("keyword"))
    return window_aggregate(kw, ["keyword"], "log_time", size, [F.count(F.lit(1)).alias("keyword_count")])


def keyword_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keyword counts in 5-second windows of log time."""
    return keyword_window_counts_frame(load(spark, data_dir, "server_logs"))


KEYWORD_WINDOW_COUNTS_SQL = "with " + LOG_SQL + """,
k as (select log_time, lower(unnest(regexp_split_to_array(substr(js->>'$.args', 4), '[,，]'))) keyword
      from rq where starts_with(js->>'$.args', 'kw=') and log_time is not null)
select time_bucket(interval 5 second, log_time) window_start, time_bucket(interval 5 second, log_time)
  + interval 5 second window_end, keyword, count(*) keyword_count from k where keyword <> '' group by all
"""


def log_tail_ingest_frame(logs: DataFrame) -> DataFrame:
    """The lines of the followed files, once each (the result the tailing source converges to)."""
    return logs.select("file_name", "line_no", "line")


def log_tail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete line of the log files once."""
    return log_tail_ingest_frame(load(spark, data_dir, "server_logs"))


LOG_TAIL_INGEST_SQL = "select distinct on (file_name, line_no) file_name, line_no, line from server_logs"
