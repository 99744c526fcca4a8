import time

from tributary.plans import corpus, logs
from tributary.plans.text_files import follow_lines, followed_lines, scan_lines

from .oracle import assert_same, duck


def test_lines_end_at_every_kind_of_line_end(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("é 1\n\n 2\r\n3\r4 x\n".encode())
    assert sorted(r.line for r in scan_lines(spark, str(tmp_path)).collect()) == ["", " 2", "3", "4 x", "é 1"]


def test_a_followed_folder_can_be_watched_and_stopped(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("1\n1\n")
    args = (spark, str(folder), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query = follow_lines(*args)
    try:
        assert query.isActive
        query.processAllAvailable()
        (folder / "b.txt").write_text("2\n")
        end = time.monotonic() + 60
        while followed_lines(spark, args[2]).count() < 3 and time.monotonic() < end:
            time.sleep(0.5)
    finally:
        query.stop()
    before = {tuple(r) for r in followed_lines(spark, args[2]).collect()}
    follow_lines(*args, until_caught_up=True)
    after = followed_lines(spark, args[2]).collect()
    assert sorted(r.line for r in after) == ["1", "1", "2"] and {tuple(r) for r in after} == before


def test_endpoint_report_matches_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        assert_same(logs.endpoint_latency_report(spark, root), duck(logs.ENDPOINT_LATENCY_REPORT_SQL, root))


def test_keywords_are_ranked_within_each_document(spark, small_root):
    rows = corpus.document_keywords(spark, small_root).collect()
    by_path = {}
    for row in sorted(rows, key=lambda r: (r.path, r["rank"])):
        by_path.setdefault(row.path, []).append(row)
    assert by_path
    for ranked in by_path.values():
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        keys = [(-round(r.weight, 6), r.word) for r in ranked]
        assert keys == sorted(keys)
