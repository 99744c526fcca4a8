"""Word-level operators over lines of text: explode, count, vectorise, weight.

Each takes a DataFrame with an identifying column set and a text or token column and
returns a DataFrame; none collects rows to the driver. Word counts use Spark's partial
aggregation, so a word that makes up a third of all tokens is pre-counted in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_words, split_on_space, utf8_text
from ..sources.topics import distinct_records, of_topic
from ..session import checkpointed
from .scan import global_rank

# A frequent term has more than one in this many rows, so there are fewer such terms than this.
FREQUENT_TERMS = 10_000


def feed_lines(records: DataFrame, topic: str = "word-feed", with_timestamp: bool = True,
               drop_copies: bool = True) -> DataFrame:
    """One row per distinct record of ``topic``: partition, offset, line (UTF-8 text) and,
    unless ``with_timestamp`` is off, timestamp. Works on a table or a stream; a stream
    keeps state to drop copies, unless ``drop_copies`` is off."""
    extra = ["timestamp"] if with_timestamp else []
    recs = of_topic(records, topic).select("topic", "partition", "offset", "value", *extra)
    return ((distinct_records(recs) if drop_copies else recs)
            .select("partition", "offset", utf8_text("value").alias("line"), *extra))


def explode_words(lines: DataFrame, text: str = "line", keep=("partition", "offset", "timestamp")) -> DataFrame:
    """One row per token of a single-space split (case and punctuation kept), with its
    0-based position in the line."""
    return lines.select(*keep, F.posexplode(split_on_space(text)).alias("position", "word")) \
        .select(*keep[:2], F.col("position").cast("int"), "word", *keep[2:])


def normalized_word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences per lower-cased, single-space-split, non-empty word."""
    return (lines.select(F.explode(normalized_words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def token_word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences per token of a single-space split, case kept (the empty token counts)."""
    return (lines.select(F.explode(split_on_space(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def term_counts(docs: DataFrame, tokens: str, keys=("partition", "offset")) -> DataFrame:
    """One row per (document, term) present: keys..., term, count."""
    return (docs.select(*keys, F.explode(tokens).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Terms ranked by total occurrences (descending, ties by term): term, total, df (the
    documents that have it), term_rank.

    The rank is computed with a distributed scan, so vocabulary size is not limited by
    what one task or the driver can hold."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    return global_rank(totals, [F.col("total").desc(), F.col("term")], name="term_rank")


def with_term_columns(counts: DataFrame, terms: DataFrame, rows: str = "df") -> DataFrame:
    """Join the columns of ``terms``, one row per term, to every row of ``counts``.

    Joining by term would gather all rows of a term in one task, which a word that most lines
    have outgrows. Terms that many rows have, as the column ``rows`` says, are few however large
    the vocabulary is: they are sent to every task, and only the rows of the others are shuffled."""
    least = terms.agg(F.sum(rows)).scalar() / FREQUENT_TERMS
    frequent, rare = F.broadcast(terms.where(F.col(rows) > least)), terms.where(F.col(rows) <= least)
    others = counts.join(frequent.select("term"), "term", "left_anti")
    return counts.join(frequent, "term").unionByName(others.join(rare, "term"))


def count_vectorize(docs: DataFrame, tokens: str, keys=("partition", "offset")) -> DataFrame:
    """Per (document, term) counts with each term's vocabulary rank. The counts feed
    both the ranking and the result, so they are written once to the checkpoint folder."""
    counts = checkpointed(term_counts(docs, tokens, keys))
    vocab = checkpointed(vocabulary(counts).select("term", "df", "term_rank"))
    return with_term_columns(counts, vocab).select(*keys, "term", "count", "term_rank")


def tf_idf(docs: DataFrame, tokens: str, keys=("partition", "offset")) -> DataFrame:
    """Per (document, term): count times ln((N + 1) / (df + 1)), N documents in total.
    The documents and their term counts are each read twice, so each is written once
    to the checkpoint folder rather than recomputed."""
    docs = checkpointed(docs.select(*keys, tokens))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    counts = checkpointed(term_counts(docs, tokens, keys))
    doc_freq = checkpointed(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return (with_term_columns(counts, doc_freq)
            .select(*keys, "term",
                    (F.col("count") * F.log((n_docs + 1) / (F.col("df") + 1))).alias("weight")))
