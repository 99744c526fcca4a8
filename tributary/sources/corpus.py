"""A document tree as lines: ``.txt`` lines and ``.docx`` paragraphs, named by file.

Input is a binary-file listing (path, content, ...), as ``spark.read.format("binaryFile")``
gives it (``read_tree``) or as stored in a table. Text files are decoded and split into
lines with built-in expressions; only ``.docx`` archives go through Python, in
``mapInPandas``, using the standard library's zip and XML readers.

Files that are not exactly ``.txt`` or ``.docx``, ``.txt`` that is not valid UTF-8 and
damaged archives are skipped; ``skipped_files`` lists them with a reason.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) as path, modification_time, length, content."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)


def doc_name(path) -> F.Column:
    """File name without folder and extension."""
    name = F.regexp_extract(path, "([^/]*)$", 1)
    return F.regexp_replace(name, "\\.[^.]*$", "")


def _text_lines(files: DataFrame) -> DataFrame:
    txt = files.where(F.col("path").endswith(".txt")).select("path", F.col("content").cast("string").alias("s"))
    txt = txt.where(F.is_valid_utf8("s")).withColumn("s", F.regexp_replace("s", "^\\x{FEFF}", ""))
    parts = F.split("s", "\n", -1)
    body = F.when(F.col("s").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = txt.where(F.col("s") != "").select("path", F.posexplode(body).alias("pos", "raw"))
    return lines.select("path", doc_name(F.col("path")).alias("doc_name"),
                        (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("raw", "\r$", "").alias("text"))


def docx_paragraphs(content: bytes) -> list[str] | None:
    """The paragraphs of a .docx archive (``<w:t>`` texts of each ``<w:p>``), or None
    when the archive or its document part cannot be read."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            xml = z.read("word/document.xml")
        root = ElementTree.fromstring(xml)
    # RuntimeError stands for encrypted parts and unknown compression methods.
    except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ElementTree.ParseError, OSError, ValueError, RuntimeError):
        return None
    return ["".join(t.text or "" for t in p.iter(_W + "t")) for p in root.iter(_W + "p")]


def _docx_rows(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            paragraphs = docx_paragraphs(bytes(content)) if content is not None else None
            if paragraphs is None:
                continue
            name = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
            out.extend((path, name, i + 1, text) for i, text in enumerate(paragraphs))
        yield pd.DataFrame(out, columns=["path", "doc_name", "line_no", "text"])


def corpus_lines(files: DataFrame) -> DataFrame:
    """One row per line or paragraph: path, doc_name, line_no (1-based), text."""
    docx = files.where(F.col("path").endswith(".docx")).select("path", "content")
    return _text_lines(files).unionByName(docx.mapInPandas(_docx_rows, schema=LINE_SCHEMA))


def _docx_status(batches):
    for pdf in batches:
        ok = [content is not None and docx_paragraphs(bytes(content)) is not None for content in pdf["content"]]
        yield pd.DataFrame({"path": pdf["path"], "readable": ok})


def skipped_files(files: DataFrame) -> DataFrame:
    """Files that contribute no lines because they cannot be read: path, reason."""
    path = F.col("path")
    kind = (F.when(path.endswith(".txt"), "txt").when(path.endswith(".docx"), "docx").otherwise("other"))
    tagged = files.select("path", "content", kind.alias("kind"))
    other = tagged.where(F.col("kind") == "other").select("path", F.lit("unsupported_type").alias("reason"))
    bad_txt = (tagged.where((F.col("kind") == "txt") & ~F.is_valid_utf8(F.col("content").cast("string")))
               .select("path", F.lit("invalid_utf8").alias("reason")))
    docx = tagged.where(F.col("kind") == "docx").select("path", "content")
    bad_docx = (docx.mapInPandas(_docx_status, schema="path string, readable boolean")
                .where(~F.col("readable")).select("path", F.lit("unreadable_archive").alias("reason")))
    return other.unionByName(bad_txt).unionByName(bad_docx)
