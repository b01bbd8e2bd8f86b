"""External-service jobs with in-process clients standing in for the services."""

import pytest

from eventide.operators.remote import with_retries
from eventide.plans import external


def test_dead_links_reasons(spark):
    # Made-up URLs and answers.
    answers = {"http://a/ok": (200, "<p>x</p>", None), "http://a/blank": (200, "  ", None),
               "http://a/gone": (404, None, None), "http://a/slow": (None, None, "TimeoutError"),
               "http://a/down": (None, None, "URLError")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(list(answers) + ["http://a/ok"])], "page_id long, url string")
    got = {r.url: r.reason for r in external.dead_links_frame(pages, lambda u, t: answers[u]).collect()}
    assert got == {"http://a/blank": "blank", "http://a/gone": "status", "http://a/slow": "timeout",
                   "http://a/down": "failed"}


def test_fill_missing_coordinates(spark):
    rows = spark.createDataFrame([("a", "Bei.jing!", None, None), ("b", "x", 1.0, 2.0), ("c", "none", None, None)],
                                 "sim_no string, plate_no string, longitude double, latitude double")
    calls = []

    def search(query):
        calls.append(query)
        return {"location": "116.4,39.9" if query == "Beijing" else None}
    got = {r.sim_no: (r.longitude, r.latitude) for r in
           external.fill_missing_coordinates_frame(rows, "plate_no", search).collect()}
    assert got == {"a": (116.4, 39.9), "b": (1.0, 2.0), "c": (None, None)}


def test_bounded_retries():
    answers = iter([500, None, 200])
    assert with_retries(lambda: next(answers), 5) == (True, 3, 200)
    assert with_retries(lambda: 503, 3) == (False, 3, 503)


@pytest.mark.parametrize("n", [0, 20, 45, 700])
def test_paged_api_reads_to_the_last_page(spark, n):
    data = [{"reqCode": f"r{i % 7}", "v": i} for i in range(n)]  # made-up API rows, without a total

    def page(p, size):
        return {"rows": data[(p - 1) * size: p * size]}
    rows = external.paged_api_frame(spark, page, "reqCode string, v long", 20)
    assert sorted(r.v for r in rows.collect()) == list(range(n))
    assert external.upsert_by_code(rows).count() == min(n, 7)


def test_paged_api_stops_behind_the_end(spark, tmp_path):
    log = str(tmp_path / "asked")

    def page(p, size):
        with open(log, "a") as f:
            f.write(f"{p}\n")
        return {"rows": [{"v": 2**60 + p if p % 2 else None}] * size if p < 17 else []}
    rows = external.paged_api_frame(spark, page, "v long", 20)
    assert {r.v for r in rows.collect()} == {None, *(2**60 + p for p in range(1, 17, 2))} and rows.count() == 320
    asked = open(log).read().split()
    assert len(asked) == len(set(asked)) == 32  # 16 pages, then each of 16 tasks sees the end once


def test_paged_api_fails_when_a_page_is_missing(spark):
    def page(p, size):
        if p == 2:
            raise TimeoutError
        return {"rows": [{"v": 1}] * size if p < 3 else []}
    with pytest.raises(Exception, match="TimeoutError"):
        external.paged_api_frame(spark, page, "v long", 20)


def test_delivery_happens_once(spark, tmp_path):
    log = str(tmp_path / "sent")

    def post(body):
        with open(log, "a") as f:
            f.write(body + "\n")
        return 200 if body == "good" else 500
    out = external.movie_message_delivery_frame(
        spark.createDataFrame([("movie", "good"), ("movie", "bad"), ("other", "x")], "msgType string, body string"), post)
    assert out.filter("delivered").count() == 1 and out.filter("not delivered").count() == 1 and out.count() == 2
    assert sorted(open(log).read().split()) == ["bad"] * 3 + ["good"]


def test_delivery_leaves_other_columns_alone(spark):
    messages = spark.createDataFrame([("movie", "good", 2**53 + 1), ("movie", None, None)], "msgType string, body string, id long")
    out = external.movie_message_delivery_frame(messages, lambda body: 200 if body else None).collect()
    assert {(r.id, r.delivered, r.attempts, r.last_status) for r in out} == {(2**53 + 1, True, 1, 200), (None, False, 3, None)}


def test_a_check_that_raises_is_a_dead_link(spark):
    def fetch(url, timeout):
        raise ValueError
    pages = spark.createDataFrame([("http://a/odd",)], "url string")  # made-up URL
    assert [r.reason for r in external.dead_links_frame(pages, fetch).collect()] == ["failed"]
