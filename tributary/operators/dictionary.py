"""Dictionary-driven rewriting of text: script conversion and word segmentation.

Both choose, for each line, the best split into dictionary pieces by dynamic
programming, which is sequential within a line; they run as Arrow-batched pandas UDFs.
The dictionary is collected once, checked against a size limit, and shipped to the
executors as a broadcast variable.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_DICTIONARY_ROWS = 1_000_000


def _collect_bounded(df: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dictionary has more than {limit} entries; it is broadcast to every task")
    return rows


# ---- script conversion ------------------------------------------------------------

def convert_line(line: str, table: dict, max_len: int) -> str:
    """Rewrite ``line`` with the phrase table: split it into pieces that are keys or
    single characters with the fewest pieces (ties to the split whose piece lengths,
    read from the left, are largest), and replace each key piece by its value."""
    n = len(line)
    if n == 0 or not table:
        return line
    count = [0] * (n + 1)
    take = [1] * (n + 1)
    for i in range(n - 1, -1, -1):
        best_c, best_l = count[i + 1] + 1, 1
        for size in range(2, min(max_len, n - i) + 1):
            if line[i:i + size] in table:
                c = count[i + size] + 1
                if c < best_c or (c == best_c and size > best_l):
                    best_c, best_l = c, size
        count[i], take[i] = best_c, best_l
    out, i = [], 0
    while i < n:
        piece = line[i:i + take[i]]
        out.append(table.get(piece, piece))
        i += take[i]
    return "".join(out)


def script_table(pairs: DataFrame, direction: str) -> dict:
    rows = _collect_bounded(pairs.where(F.col("direction") == direction).select("src", "dst"))
    return {r.src: r.dst for r in rows if r.src}


def convert_script(c, pairs: DataFrame, direction: str = "to_simplified") -> Column:
    """A column expression rewriting text between scripts with ``pairs``
    (direction, src, dst) of the given direction."""
    if direction not in ("to_simplified", "to_traditional"):
        raise ValueError("direction is 'to_simplified' or 'to_traditional'")
    spark = pairs.sparkSession
    table = script_table(pairs, direction)
    max_len = max((len(k) for k in table), default=1)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf(T.StringType())
    def convert(lines: pd.Series) -> pd.Series:
        t = shared.value
        return lines.map(lambda s: None if s is None else convert_line(s, t, max_len))

    col = F.col(c) if isinstance(c, str) else c
    return convert(col)


# ---- segmentation -----------------------------------------------------------------

_RUNS = re.compile(r"[A-Za-z0-9]+|\s+|[^A-Za-z0-9\s]+")
_TOL = 1e-9


def segment_line(line: str, logp: dict, unknown: float, max_len: int) -> list[str]:
    """Split a line into pieces: a run of ASCII letters and digits is one piece, white
    space is no piece, and every other stretch is split into lexicon words or single
    characters maximising the sum of log probabilities (a piece outside the lexicon
    has frequency 1); ties go to fewer pieces, then to longer pieces from the left."""
    pieces: list[str] = []
    for run in _RUNS.findall(line):
        if run.isspace():
            continue
        if run[0].isascii() and run[0].isalnum():
            pieces.append(run)
            continue
        n = len(run)
        score = [0.0] * (n + 1)
        count = [0] * (n + 1)
        take = [1] * (n + 1)
        for i in range(n - 1, -1, -1):
            best_s = logp.get(run[i], unknown) + score[i + 1]
            best_c, best_l = count[i + 1] + 1, 1
            for size in range(2, min(max_len, n - i) + 1):
                lp = logp.get(run[i:i + size])
                if lp is None:
                    continue
                s, c = lp + score[i + size], count[i + size] + 1
                if s > best_s + _TOL or (abs(s - best_s) <= _TOL and (c < best_c or (c == best_c and size > best_l))):
                    best_s, best_c, best_l = s, c, size
            score[i], count[i], take[i] = best_s, best_c, best_l
        i = 0
        while i < n:
            pieces.append(run[i:i + take[i]])
            i += take[i]
    return pieces


def lexicon_model(lexicon: DataFrame) -> tuple[dict, float, int]:
    """(log probability per word, log probability of an unknown piece, longest word)."""
    rows = _collect_bounded(lexicon.select("word", "freq"))
    total = float(sum(r.freq for r in rows))
    logp = {r.word: math.log(r.freq / total) for r in rows if r.word}
    return logp, math.log(1.0 / total), max((len(w) for w in logp), default=1)


def segment(c, lexicon: DataFrame) -> Column:
    """A column expression giving the pieces (array of strings) of each line."""
    logp, unknown, max_len = lexicon_model(lexicon)
    shared = lexicon.sparkSession.sparkContext.broadcast(logp)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def pieces(lines: pd.Series) -> pd.Series:
        table = shared.value
        return lines.map(lambda s: None if s is None else segment_line(s, table, unknown, max_len))

    col = F.col(c) if isinstance(c, str) else c
    return pieces(col)


FUNCTION_TAGS = ("p", "c", "u", "y")


def function_words(lexicon: DataFrame, tags=FUNCTION_TAGS) -> list[str]:
    return [r.word for r in _collect_bounded(lexicon.where(F.col("pos").isin(*tags)).select("word"))]


def content_words(pieces, lexicon: DataFrame) -> Column:
    """Pieces without function words (lexicon tags p, c, u, y) and without pieces made
    only of punctuation or symbols; order and repeats kept. The function words are a
    part of the lexicon, whose size is checked, and are looked up as a hash set."""
    words = function_words(lexicon)
    col = F.col(pieces) if isinstance(pieces, str) else pieces
    kept = F.filter(col, lambda w: ~w.rlike("^[\\p{P}\\p{S}]+$"))
    return F.filter(kept, lambda w: ~w.isin(words)) if words else kept
