"""Cleans a document table for training and encodes it, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.contamination import find_contamination, is_contaminated
from tributary.llm.languages import UNKNOWN, chance_score, learn_languages, predict_language
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.personal_data import without_personal_data
from tributary.llm.pieces import encode_pieces, read_model
from tributary.llm.queries import tokenizer_file
from tributary.session import run_folder
from tributary.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, whose language nobody can tell, and those that are
    no more like a labelled language than chance makes them, whatever their length. Without
    labelled documents, every text with a letter stays."""
    prototypes = learn_languages(docs, even=True)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(F.col("text"), prototypes)
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return judged.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= chance_score())).select("doc.*")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Rows without
    an id stay, and rows that repeat an id stay or go together."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that test items make up a twentieth of or more."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    scanned = find_contamination(rows, read_table(spark, root, "benchmark"))
    return scanned.where(~is_contaminated(F.col("found"))).select("doc.*")


def masked_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts and bring their lengths up to date."""
    masked = docs.withColumn("text", without_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document, segmented with merge dropout."""
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", encode_pieces(spark, F.col("text"), F.col("doc_id"), model).alias("ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", first_of_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("personal data", masked_personal_data),
    ("piece ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before wrote."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
