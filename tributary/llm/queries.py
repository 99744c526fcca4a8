"""The operators of this package applied to the standard tables.

Every function takes a session and a folder of Parquet tables and covers whole tables. Long
results such as texts and token ids are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.alignment import align_tokens, with_link_counts
from tributary.llm.contamination import find_contamination, hit_words, is_contaminated
from tributary.llm.languages import learn_languages, predict_language
from tributary.llm.mixing import count_words, mix_sources
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.personal_data import BASE_KINDS, personal_spans
from tributary.llm.pieces import encode_pieces, read_model
from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.url_rules import judge_pages, url_host, url_path
from tributary.session import run_folder
from tributary.tables import read_table

# Site sections to keep or leave out, as (host, start of the path, action).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Every fifth document, by a checksum of its id, is kept out of language training.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
END_OF_DOCUMENT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", F.col("n_words").cast("long"), F.col("n_removed").cast("long"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of test items, and how many of their words those cover."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scanned = find_contamination(docs, read_table(spark, root, "benchmark"))
    found = F.col("found")
    return scanned.select("doc_id", found["n_words"].alias("n_words"), hit_words(found).alias("n_hit"),
                          F.size(found["items"]).cast("long").alias("n_items"),
                          F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
                          is_contaminated(found).alias("contaminated"))


def sampled_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document under merge dropout, and whether they decode to its text."""
    model = read_model(model_path or tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", encode_pieces(spark, F.col("text"), F.col("doc_id"), model, checked=True).alias("p"))
    return encoded.select("doc_id", F.size("p.ids").cast("long").alias("n_pieces"), "p.ids", "p.lossless")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or else by its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = judge_pages(read_table(spark, root, "pages").select("page_id", "url", "html"), rules)
    return judged.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         "judged.rule", "judged.verdict")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by word pairs, named after their first document."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    prototypes = learn_languages(docs.where(f"not ({HELD_OUT})"))
    return docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), predict_language(F.col("text"), prototypes).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = read_table(spark, root, "documents").select("doc_id", personal_spans(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(list(BASE_KINDS)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def tokenized_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of all documents, written to files in order of id and read back."""
    with open(tokenizer_path or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, definition, END_OF_DOCUMENT)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model line up in every document."""
    with open(tokenizer_file("byte_bpe_50k.json", folder), encoding="utf-8") as file:
        definition = file.read()
    model = read_model(tokenizer_file("piece_bpe_32k.model", folder))
    docs = read_table(spark, root, "documents").select("doc_id", align_tokens(spark, F.col("text"), definition, model).alias("t"))
    digest = F.when(F.col("t.n_a") > 0, F.sha2("t.groups", 256)).otherwise("").alias("groups_sha256")
    found = with_link_counts(docs.select("doc_id", "t.n_a", "t.n_b", "t.n_groups", digest, "t.pairs", "t.times"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix takes of each document. Sources weigh 1, 2 and 3 in turn, in
    the order of their names; within a source, documents labelled good are drawn twice as readily
    as others and those labelled bad half as readily."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    labels = read_table(spark, root, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weights = docs.select("source").distinct().select("source", ((rank - 1) % 3 + 1).alias("weight"))
    return mix_sources(docs.join(labels, "doc_id", "left").withColumn("quality", quality), weights, quality="quality")
