"""The tailing file source: whole lines once, resumed from saved offsets."""

import os

from eventide.streaming import jobs
from eventide.streaming.sinks import AppendTable


def _run(spark, root, sink, ckpt):
    jobs.log_tail_ingest(spark, {"logs": root}, sink, ckpt).awaitTermination()
    return sorted(tuple(r) for r in AppendTable(sink).read(spark).collect())


def test_tail_resumes_and_waits_for_complete_lines(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "h1").mkdir(parents=True)
    a, b = root / "h1" / "app.log", root / "b.log"
    # Made-up log lines, including non-ASCII text and a line still being written.
    a.write_bytes("first\nsecond é\nthi".encode())
    b.write_bytes(b"x\n")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    assert _run(spark, str(root), sink, ckpt) == [("b.log", 1, "x"), ("h1/app.log", 1, "first"),
                                                  ("h1/app.log", 2, "second é")]
    with open(a, "ab") as f:
        f.write("rd 三\nfourth\n".encode())
    with open(b, "ab") as f:
        f.write(b"y\r\n")
    got = _run(spark, str(root), sink, ckpt)
    assert got == [("b.log", 1, "x"), ("b.log", 2, "y\r"), ("h1/app.log", 1, "first"), ("h1/app.log", 2, "second é"),
                   ("h1/app.log", 3, "third 三"), ("h1/app.log", 4, "fourth")]
    assert _run(spark, str(root), sink, ckpt) == got
    assert os.path.exists(ckpt)
