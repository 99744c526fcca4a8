import os

import pytest

from tests.oracle import assert_same, duck
from tributary.plans import logs as lp
from tributary.session import run_folder

ORACLES = [
    (lp.filter_log_regex, lp.FILTER_LOG_REGEX_SQL),
    (lp.stable_event_ids, lp.STABLE_EVENT_IDS_SQL),
    (lp.route_logs_by_state, lp.ROUTE_LOGS_BY_STATE_SQL),
    (lp.replicate_logs, lp.REPLICATE_LOGS_SQL),
    (lp.logs_to_time_buckets, lp.LOGS_TO_TIME_BUCKETS_SQL),
    (lp.archive_log_events, lp.ARCHIVE_LOG_EVENTS_SQL),
    (lp.error_digest, lp.ERROR_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_logs_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root))


def test_keep_and_drop_partition_events(spark, odd_root):
    keep = lp.filter_log_regex(spark, odd_root, mode="keep")
    drop = lp.filter_log_regex(spark, odd_root, mode="drop")
    total = lp.events(spark, odd_root).count()
    assert keep.count() + drop.count() == total
    assert keep.join(drop, ["file_path", "byte_offset"]).count() == 0


def test_optional_replica_failure_is_ignored(spark, small_root, tmp_path):
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("x")
    base = run_folder(spark, "replica-test")
    dests = {"c1": f"{base}/c1", "c2": f"{base}/c2", "c3": str(blocker / "c3")}
    got = lp.replicate_logs(spark, small_root, dests).toPandas()
    n = lp.events(spark, small_root).count()
    assert set(got.destination) == {"c1", "c2"}
    assert (got.groupby("destination").size() == n).all()
    dests["c2"] = str(blocker / "c2")
    with pytest.raises(Exception):
        lp.replicate_logs(spark, small_root, dests)


def test_bucket_files_hold_bodies(spark, small_root, tmp_path):
    out = str(tmp_path / "buckets")
    got = lp.logs_to_time_buckets(spark, small_root, out=out, max_lines_per_file=50)
    lines = spark.read.text(out).count()
    assert lines == got.count()
    assert all(p.endswith("/00") for p in got.toPandas().bucket_path)
    assert any(d.startswith("day=") for d in os.listdir(out))


@pytest.mark.parametrize("block_bits", [0, 8])
def test_stack_lines_are_found_across_blocks(spark, odd_root, block_bits):
    assert_same(lp.error_digest(spark, odd_root, block_bits), duck(lp.ERROR_DIGEST_SQL, odd_root))
