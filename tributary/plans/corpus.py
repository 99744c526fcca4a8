"""Jobs over a Chinese document tree: lines, cleaning, script conversion, segmentation,
content words, TF-IDF of segments, and character statistics.

``root`` holds ``corpus_files.parquet`` (a binary-file listing of the tree),
``script_pairs.parquet`` and ``zh_lexicon.parquet``. Character statistics are computed
as (character, document) counts, which a common character present in every document
does not skew: the counts are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.chinese import characters, clean_text
from ..operators import dictionary as dic
from ..session import checkpointed, run_folder
from ..sources.corpus import corpus_lines, skipped_files
from ..tables import read_table

LINE_KEYS = ["path", "line_no"]


def lines(spark: SparkSession, root: str) -> DataFrame:
    return corpus_lines(read_table(spark, root, "corpus_files"))


def extract_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per .txt line or .docx paragraph: path, doc_name, line_no, text."""
    return lines(spark, root)


def clean_corpus_text(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus line without punctuation, symbols, white space, ASCII letters and digits."""
    return lines(spark, root).select(*LINE_KEYS, clean_text("text").alias("cleaned"))


def convert_corpus_script(spark: SparkSession, root: str, direction: str = "to_simplified") -> DataFrame:
    """Every corpus line rewritten between Traditional and Simplified script."""
    pairs = read_table(spark, root, "script_pairs")
    return lines(spark, root).select(*LINE_KEYS, dic.convert_script("text", pairs, direction).alias("converted"))


def _pieces(spark: SparkSession, root: str) -> DataFrame:
    lexicon = read_table(spark, root, "zh_lexicon")
    return lines(spark, root).select(*LINE_KEYS, dic.segment("text", lexicon).alias("pieces")), lexicon


def segment_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus line split into lexicon words, joined by spaces."""
    pieces, _ = _pieces(spark, root)
    return pieces.select(*LINE_KEYS, F.array_join("pieces", " ").alias("segmented"))


def corpus_content_words(spark: SparkSession, root: str) -> DataFrame:
    """The segmented words of every line without function words and punctuation."""
    pieces, lexicon = _pieces(spark, root)
    return pieces.select(*LINE_KEYS, dic.content_words("pieces", lexicon).alias("words"))


def segment_corpus_tfidf(spark: SparkSession, root: str, num_features: int = 10) -> DataFrame:
    """Segmented words of every line hashed into ``num_features`` buckets and weighted
    by inverse document frequency over the lines."""
    pieces, _ = _pieces(spark, root)
    tf = HashingTF(inputCol="pieces", outputCol="tf", numFeatures=num_features).transform(pieces)
    model = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
    return model.transform(tf).select(*LINE_KEYS, vector_to_array("tfidf").alias("tfidf"))


def simplified_characters(spark: SparkSession, root: str) -> DataFrame:
    """Each remaining character occurrence of the cleaned, simplified lines: doc_name, character."""
    pairs = read_table(spark, root, "script_pairs")
    converted = lines(spark, root).select(
        "doc_name", dic.convert_script(clean_text("text"), pairs, "to_simplified").alias("s"))
    return converted.select("doc_name", F.explode(characters("s")).alias("character"))


def char_document_index(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every cleaned, simplified character in each document name."""
    chars = simplified_characters(spark, root)
    return chars.groupBy("character", "doc_name").agg(F.count(F.lit(1)).alias("occurrences"))


DOCUMENT_SEPARATOR = ",  "


def char_report(index: DataFrame) -> DataFrame:
    """count, character, documents (names sorted by code point, joined by a comma and
    two spaces), ordered by count and then character, both descending."""
    report = index.groupBy("character").agg(
        F.sum("occurrences").alias("count"),
        F.array_join(F.array_sort(F.collect_list("doc_name")), DOCUMENT_SEPARATOR).alias("documents"))
    return report.select("count", "character", "documents").orderBy(F.desc("count"), F.desc("character"))


def write_skipped_files(files: DataFrame, folder: str) -> None:
    """Write the list of unreadable files as one CSV file; all tasks share in checking them."""
    skipped_files(files).repartition(1).write.mode("overwrite").option("header", "true").csv(folder)


def corpus_char_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sorted character report, written as one CSV file (with a header) next to a
    list of skipped files; returns the report."""
    folder = out or run_folder(spark, "char-report")
    report = char_report(char_document_index(spark, root))
    report.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{folder}/report")
    write_skipped_files(read_table(spark, root, "corpus_files"), f"{folder}/skipped")
    return report


def document_keywords(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """The ``count`` words of every document that weigh most: occurrences times the inverse
    frequency of documents with the word. Traditional and Simplified texts share words."""
    lexicon = read_table(spark, root, "zh_lexicon")
    converted = lines(spark, root).select(
        "path", "doc_name", dic.convert_script("text", read_table(spark, root, "script_pairs"), "to_simplified").alias("text"))
    pieces = converted.select("path", "doc_name", dic.segment("text", lexicon).alias("pieces"))
    words = pieces.select("path", "doc_name", F.explode(dic.content_words("pieces", lexicon)).alias("word"))
    counts = checkpointed(words.where(~F.col("word").rlike(r"^[A-Za-z0-9]+\z"))
                          .groupBy("path", "doc_name", "word").agg(F.count("*").alias("occurrences")))
    files = counts.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("df"))
    weighed = counts.join(spread, "word").withColumn("weight", F.col("occurrences") * F.log((F.lit(files) + 1) / (F.col("df") + 1)))
    order = Window.partitionBy("path").orderBy(F.round("weight", 6).desc(), "word")
    ranked = weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("path", "doc_name", "rank", "word", "occurrences", "weight")
