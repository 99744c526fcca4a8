import io
import math
import re
import unicodedata
import zipfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.operators.dictionary import convert_line, segment_line
from tributary.plans import corpus as cp
from tributary.sources.corpus import corpus_lines, skipped_files
from tributary.tables import read_table


def _docx(paragraphs):
    body = "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paragraphs)
    xml = ('<?xml version="1.0"?><w:document xmlns:w="http://schemas.openxmlformats.org/'
           f'wordprocessingml/2006/main"><w:body>{body}</w:body></w:document>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def test_extraction_rules(spark):
    # Made-up document tree covering each extraction rule.
    files = [
        ("/t/a/one.txt", "﻿第一\r\n第二\n\n末".encode()),
        ("/t/b/one.txt", "行\n".encode()),
        ("/t/empty.txt", b""),
        ("/t/u16.txt", "中文".encode("utf-16")),
        ("/t/upper.TXT", "不".encode()),
        ("/t/doc.docx", _docx(["甲乙", "丙 &amp; 丁", ""])),
        ("/t/broken.docx", b"PK\x03\x04 not really"),
        ("/t/pic.jpg", b"\xff\xd8"),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    got = sorted(tuple(r) for r in corpus_lines(df).collect())
    assert got == sorted([
        ("/t/a/one.txt", "one", 1, "第一"), ("/t/a/one.txt", "one", 2, "第二"),
        ("/t/a/one.txt", "one", 3, ""), ("/t/a/one.txt", "one", 4, "末"),
        ("/t/b/one.txt", "one", 1, "行"),
        ("/t/doc.docx", "doc", 1, "甲乙"), ("/t/doc.docx", "doc", 2, "丙 & 丁"), ("/t/doc.docx", "doc", 3, ""),
    ])
    skipped = {r.path: r.reason for r in skipped_files(df).collect()}
    assert skipped == {"/t/u16.txt": "invalid_utf8", "/t/upper.TXT": "unsupported_type",
                       "/t/broken.docx": "unreadable_archive", "/t/pic.jpg": "unsupported_type"}


def _py_lines(files):
    out = []
    for path, content in files:
        if not path.endswith(".txt"):
            continue
        try:
            s = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        s = s[1:] if s.startswith("﻿") else s
        if s == "":
            continue
        parts = s.split("\n")
        if s.endswith("\n"):
            parts = parts[:-1]
        name = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        out += [(path, name, i + 1, p[:-1] if p.endswith("\r") else p) for i, p in enumerate(parts)]
    return out


def _py_clean(s):
    return "".join(ch for ch in s if not (unicodedata.category(ch)[0] in "PSZ" or ch in "\t\n\x0b\f\r\x85"
                                          or (ch.isascii() and ch.isalnum())))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_lines_and_cleaning_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    files = [(r.path, r.content) for r in read_table(spark, root, "corpus_files").select("path", "content").collect()]
    expected = _py_lines(files)
    got = sorted(tuple(r) for r in cp.extract_corpus_lines(spark, root).collect())
    assert got == sorted(expected)
    cleaned = {(r.path, r.line_no): r.cleaned for r in cp.clean_corpus_text(spark, root).collect()}
    for path, _, no, text in expected:
        assert cleaned[(path, no)] == _py_clean(text)


def test_clean_example(spark):
    from tributary.functions.chinese import clean_text
    df = spark.createDataFrame([("第3卷，Vol.7",), ("　甲 乙\t丙！",)], "s string")
    got = [r.c for r in df.select(clean_text("s").alias("c")).collect()]
    assert got == ["第卷", "甲乙丙"]


def _all_splits(s, keys, max_len):
    if not s:
        yield []
        return
    for size in range(1, min(max_len, len(s)) + 1):
        head = s[:size]
        if size == 1 or head in keys:
            for rest in _all_splits(s[size:], keys, max_len):
                yield [head] + rest


def _brute_convert(s, table):
    max_len = max(map(len, table))
    splits = list(_all_splits(s, table, max_len))
    best = min(splits, key=lambda sp: (len(sp), [-len(p) for p in sp]))
    return "".join(table.get(p, p) for p in best)


KEYS = ["AB", "BCD", "B", "CD", "ABC", "D", "DA"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABCDx", max_size=9))
def test_convert_line_matches_brute_force(s):
    table = {k: k.lower() for k in KEYS}
    assert convert_line(s, table, 3) == _brute_convert(s, table)


def test_convert_example():
    assert convert_line("ABCD", {"AB": "1", "BCD": "2"}, 3) == "A2"


def _brute_segment(run, logp, unknown, max_len):
    best = None
    for sp in _all_splits(run, logp, max_len):
        if any(len(p) > 1 and p not in logp for p in sp):
            continue
        score = sum(logp.get(p, unknown) for p in sp)
        key = (round(score, 9), -len(sp), [len(p) for p in sp])
        if best is None or key > best[0]:
            best = (key, sp)
    return best[1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="甲乙丙丁", max_size=8))
def test_segment_matches_brute_force(s):
    freq = {"甲乙": 50, "乙丙": 40, "甲": 30, "丙丁": 20, "甲乙丙": 5, "丁": 1}
    total = sum(freq.values())
    logp = {w: math.log(f / total) for w, f in freq.items()}
    got = segment_line(s, logp, math.log(1 / total), 3)
    assert got == (_brute_segment(s, logp, math.log(1 / total), 3) if s else [])


def test_segment_runs():
    logp = {"中文": math.log(0.5), "文": math.log(0.25)}
    assert segment_line("中文 abc12，文", logp, math.log(0.01), 2) == ["中文", "abc12", "，", "文"]


def test_char_index_laws(spark, small_root):
    index = cp.char_document_index(spark, small_root).toPandas()
    report = cp.char_report(cp.char_document_index(spark, small_root)).toPandas()
    counts = index.groupby("character").occurrences.sum()
    assert dict(zip(report.character, report["count"])) == counts.to_dict()
    for _, r in report.head(50).iterrows():
        names = sorted(index[index.character == r.character].doc_name)
        assert r.documents == ",  ".join(names)
    keys = list(zip(-report["count"], [-ord(c) for c in report.character]))
    assert keys == sorted(keys)


def test_char_index_matches_python(spark, small_root):
    pairs = read_table(spark, small_root, "script_pairs").where("direction = 'to_simplified'").toPandas()
    table = dict(zip(pairs.src, pairs.dst))
    max_len = max(map(len, table))
    files = [(r.path, r.content) for r in read_table(spark, small_root, "corpus_files").collect()]
    want = Counter()
    for path, name, _, text in _py_lines(files):
        for ch in convert_line(_py_clean(text), table, max_len):
            want[(ch, name)] += 1
    got = {(r.character, r.doc_name): r.occurrences for r in cp.char_document_index(spark, small_root).collect()}
    assert got == dict(want)


def test_content_words(spark, small_root):
    lex = read_table(spark, small_root, "zh_lexicon").toPandas()
    function = set(lex[lex.pos.isin(["p", "c", "u", "y"])].word)
    seg = {(r.path, r.line_no): r.segmented for r in cp.segment_corpus(spark, small_root).collect()}
    words = cp.corpus_content_words(spark, small_root).collect()
    for r in words[:300]:
        pieces = seg[(r.path, r.line_no)].split(" ") if seg[(r.path, r.line_no)] else []
        want = [p for p in pieces if p not in function
                and not all(unicodedata.category(c)[0] in "PS" for c in p)]
        assert list(r.words) == want
    lines = {(r.path, r.line_no): r.text for r in cp.extract_corpus_lines(spark, small_root).collect()}
    for key, text in list(lines.items())[:300]:
        assert seg[key].replace(" ", "") == re.sub(r"\s", "", text)


def test_segment_tfidf_shape(spark, small_root):
    got = cp.segment_corpus_tfidf(spark, small_root).toPandas()
    assert len(got) == cp.extract_corpus_lines(spark, small_root).count()
    assert got.tfidf.map(len).eq(10).all()


def test_files_are_checked_by_many_tasks_and_listed_in_one_file(spark, tmp_path):
    files = spark.range(0, 8, 1, 4).selectExpr("concat(id, '.pdf') as path", "cast('' as binary) as content")
    spark.sparkContext.setJobGroup("skipped-files", "list of skipped files")
    cp.write_skipped_files(files, str(tmp_path / "skipped"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("skipped-files") for s in tracker.getJobInfo(job).stageIds}
    written = [path.read_text() for path in (tmp_path / "skipped").glob("*.csv")]
    assert len(written) == 1 and len(written[0].splitlines()) == 9
    assert any(info.numTasks > 1 for info in map(tracker.getStageInfo, stages) if info)
