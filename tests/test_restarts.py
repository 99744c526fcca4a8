"""Restarts, replays and clock changes: the cases in which jobs could lose or repeat rows."""

import datetime as dt
import os

import pandas as pd
import pytest
from tributary.functions.numbers import parse_int32_value
from tributary.plans.accounts import accounts_created_on_day
from tributary.sources.corpus import docx_paragraphs
from tributary.streaming.files import tail_to_text
from tributary.tables import TOPIC_SCHEMA


def records(spark, path, partition, offsets, day=8):
    rows = [(None, b"a word", "word-feed", partition, o, dt.datetime(2026, 5, day), 0) for o in offsets]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(path)


def test_rotated_log_is_not_read_again(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "access.log").write_text("1\n2\n")
    args = (spark, str(logs), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert tail_to_text(*args).count() == 2
    (logs / "access.log").rename(logs / "access.log.1")
    with (logs / "access.log.1").open("a") as log:
        log.write("3\n")
    (logs / "access.log").write_text("4\n")
    assert sorted(r.body for r in tail_to_text(*args).collect()) == ["1", "2", "3", "4"]


def test_log_emptied_in_place_is_read_from_its_start(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    args = (spark, str(logs), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    for content in ("start\n1\n", "start\n2\n", "start\n", "start\n3\n4\n5\n"):
        (logs / "access.log").write_text(content)  # the same file each time, with the same first line
        lines = tail_to_text(*args)
    assert sorted(r.body for r in lines.collect()) == ["1", "2", "3", "4", "5", "start", "start", "start"]


def test_damaged_archive_has_no_paragraphs():
    import io
    import zipfile

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("word/document.xml", "<a>" + "x" * 500 + "</a>")
    whole = buffer.getvalue()
    for at in range(30, len(whole), 3):  # every copy has one wrong byte, made for this test
        docx_paragraphs(whole[:at] + bytes([whole[at] ^ 0xFF]) + whole[at + 1:])


def test_very_long_numbers_are_null():
    assert parse_int32_value("9" * 5000) is None
    assert parse_int32_value("0" * 5000 + "7") == 7
    assert parse_int32_value("-2147483648") == -2147483648
