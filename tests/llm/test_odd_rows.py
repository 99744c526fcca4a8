"""Every operator and pipeline stage on rows with nulls, repeats, clashing columns, and none."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.personal_data import personal_spans, without_personal_data
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.url_rules import judge_pages

WORDS = " ".join(f"word{i}" for i in range(40))
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
BIG = 2**60 + 1  # would change as a floating-point number


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [document(None, WORDS), document(None, None, None), document(BIG, WORDS), document(7, WORDS), document(7, WORDS),
            document(8, None), document(9, ""), document(10, "12 !?"), document(11, "a lone text", None), document(12, "x" * 300_000 + " end")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_of_rows_without_id_and_repeated_rows(documents):
    got = sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in near_duplicates(documents).collect())
    assert got == sorted([(0, 0, 36), (0, 0, 0), (BIG, 7, 36), (7, 7, 36), (7, 7, 36), (8, 8, 0), (9, 9, 0), (10, 10, 1), (11, 11, 1), (12, 12, 1)])


def test_token_files_keep_rows_without_id(spark, documents, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        write_token_files(documents, str(tmp_path / "files"), file.read(), 2)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 7, 7, 8, 9, 10, 11, 12, BIG]
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]


def test_pages_keep_columns_named_like_inner_ones(spark):
    names = ["rule", "action", "shared", "node", "component", "ending", "a.b"]
    pages = spark.createDataFrame([(1, "http://a.net/x", None, *names)] * 2 + [(None, None, None, *[None] * 7)],
                                  "page_id long, url string, html string, " + ", ".join(f"`{n}` string" for n in names))
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, action string")
    got = sorted(judge_pages(pages, rules).collect(), key=lambda r: r.page_id or 0)
    assert [(r.page_id, r.judged["verdict"]) for r in got] == [(None, "allow"), (1, "block"), (1, "block")]
    assert all([r[n] for n in names] == names for r in got[1:])
    assert judge_pages(pages.limit(0), rules).count() == 0
    assert {r.judged["verdict"] for r in judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_personal_data_columns_of_odd_texts(spark, documents):
    got = documents.select("text", personal_spans(F.col("text")).alias("spans"), without_personal_data(F.col("text")).alias("masked")).collect()
    assert all(r.spans == [] and r.masked == r.text for r in got)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([(1, "a lone text"), (None, None)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


# Text 11 shares hardly a run of letters with the few labelled texts here, so its language is not among theirs.
@pytest.mark.parametrize("name, gone", [("language", [None, 8, 9, 10, 11]), ("near duplicates", [BIG]), ("benchmark passages", [11]),
                                        ("personal data", []), ("piece ids", [])])
def test_stages_take_odd_rows_and_extra_columns(spark, documents, root, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    clashing = documents.select("*", *[F.lit(n).alias(n) for n in ("id", "found", "doc", "component_id", "ids", "first")])
    expected = [r.doc_id for r in documents.select("doc_id").collect()]
    for key in gone:
        expected.remove(key)
    got = stage(spark, clashing, root)
    assert sorted(r.doc_id or 0 for r in got.collect()) == sorted(key or 0 for key in expected)
    if name != "piece ids":
        assert got.columns == clashing.columns
    assert stage(spark, clashing.limit(0), root).count() == 0


def test_documents_without_labels_keep_every_text_with_a_letter(spark, documents, root):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    got = dict(corpus_pipeline.STAGES)["language"](spark, unlabelled, root)
    assert got.columns == unlabelled.columns
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 7, 7, 11, 12, BIG]


def test_language_stage_drops_what_is_like_no_labelled_language(spark, mid_root, root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet").select("doc_id", "text", F.expr("if(doc_id % 2 = 0, lang, null)").alias("lang"))
    # Made up for this test: Greek, Chinese, and letters without sense.
    strange = ["Η γλώσσα είναι ένα σύστημα επικοινωνίας των ανθρώπων με λέξεις", "语言是人类最重要的交际工具也是思维的工具" * 3,
               "xkqzj wvbnq zzxqk pqwxz jjqvk wqxzv kkzqj vxwqp zqkxj qqvwz", "Η γλώσσα είναι", "语言是人类", "Язык"]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(strange)], "doc_id long, text string, lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs.union(added), root).select("doc_id")
    assert kept.where("doc_id < 0").count() == 0
    assert docs.where(F.col("text").rlike(r"\p{L}")).join(kept, "doc_id", "left_anti").count() == 0
