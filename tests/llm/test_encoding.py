"""Piece encoding and token files: exact round trips, and agreement with the libraries."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm.pieces import WORD, PieceModel, Sampler, Segmenter, decode_pieces, encode_pieces, read_model, split_words
from tributary.llm.token_files import WordEncoder, pack_block, read_token_files, unpack_block, write_token_files

TEXTS = ["", " ", "a  b\n\nc ", "Plain words, then more words.", "x" * 200, "日本語 ▁ é É   İx", "don't 12 <|endoftext|>x", "\ttab\x85 \x1c q%%%"]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_without_dropout_pieces_equal_the_library(model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    segmenter = Segmenter(PieceModel(model), 0.0)
    for text in [t for t in TEXTS if t and "▁" not in t]:  # the library reads this mark as a space
        words = WORD.findall(" " + text)
        assert np.frombuffer(b"".join(segmenter.segment(words, np.zeros(len(words), np.uint64))), np.int32).tolist() == library.encode(text)


def test_short_and_long_words_take_the_same_merges(model):
    segmenter, pick = Segmenter(PieceModel(model), 0.3), random.Random(3)
    words = ["".join(pick.choice("etaoinshr é▁") for _ in range(12)) for _ in range(300)]
    assert segmenter.together(words, 1) == [segmenter.alone(word, 1) for word in words]


def test_pieces_vary_by_document_and_decode_to_the_text(spark, model):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*TEXTS, None] + ["the same sentence again"] * 30)], "key long, text string, ids string")
    encoded = df.withColumn("pieces", encode_pieces(spark, F.col("text"), F.col("key"), model, rate=0.3))
    rows = encoded.withColumn("back", decode_pieces(spark, F.col("pieces"), model)).collect()
    assert all(r.back == r.text for r in rows)
    assert len({tuple(r.pieces) for r in rows if r.text == "the same sentence again"}) > 4


def test_every_occurrence_of_a_word_is_drawn_on_its_own(model):
    pieces = PieceModel(model)
    sampler, words = Sampler(pieces, 0.1, 0), [" sentence", " again", " " + "long" * 9] * 2000
    keys = sampler.keys(np.array([5, 6], np.uint64), np.array([3000, 3000]))
    found = sampler.segment(words, keys)
    assert found == Segmenter(pieces, 0.1).segment(words, keys)  # kept results change nothing
    assert min(len(set(found[:3000:3])), len(set(found[3000::3]))) > 4 and found[:3000] != found[3000:]


def test_words_met_once_have_no_plain_segmentation(model, monkeypatch):
    pieces = PieceModel(model)
    sampler, learnt = Sampler(pieces, 0.1, 0), []
    learn = sampler.learn
    monkeypatch.setattr(sampler, "learn", lambda words: learnt.extend(words) or learn(words))
    for words in ([" rare", " twice", " twice"], [" rare", " other"], [" rare", " twice"]):
        keys = sampler.keys(np.array([5], np.uint64), np.array([len(words)]))
        assert sampler.segment(words, keys) == Segmenter(pieces, 0.1).segment(words, keys)
    assert learnt == [" twice", " rare"]


def test_words_are_split_alike_with_and_without_double_spaces():
    pick = random.Random(4)
    for text in [*TEXTS, *("".join(pick.choices("ab \n\0é", [4, 4, 3, 1, 0.2, 1], k=9)) for _ in range(2000))]:
        assert split_words(" " + text) == WORD.findall(" " + text)


def test_a_worker_loads_the_model_once(spark, model, tmp_path, monkeypatch):
    class Noted(PieceModel):
        def __init__(self, file):
            super().__init__(file)
            (tmp_path / os.urandom(8).hex()).write_text(str(os.getpid()))

    monkeypatch.setattr("tributary.llm.pieces.PieceModel", Noted)
    rows = spark.range(0, 24, numPartitions=24).select(encode_pieces(spark, F.concat(F.lit("word "), "id"), F.col("id"), model).alias("ids"))
    assert rows.where("size(ids) > 0").count() == 24
    loads = [file.read_text() for file in tmp_path.iterdir()]
    assert loads and len(loads) == len(set(loads))


def test_word_encoder_equals_the_whole_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer)
    texts = [*TEXTS, "It's Élan. We'll go; (now) Don't! naïve-ness_x 3rd"]
    whole = [e.ids for e in encoder.whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == whole


def test_other_tokenizers_keep_case_and_spaces(tokenizer):
    import json

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    keeps_case = json.loads(tokenizer)
    keeps_case["normalizer"] = {"type": "NFC"}
    texts = ["Hello World", *[t for t in TEXTS if "<|" not in t], "It's Élan. NOT lower"]
    for definition in (byte_level, json.dumps(keeps_case)):
        whole = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(definition).encode(texts)] == whole


@pytest.mark.parametrize("ids", [[], [0], [1, 70_000, 2**32 - 1], list(range(500))])
def test_blocks_unpack_to_their_ids(ids):
    assert unpack_block(pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_token_files_keep_order_and_ids(spark, tokenizer, tmp_path):
    texts = [None, *TEXTS] * 3
    df = spark.createDataFrame([(7 * i - 50, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    write_token_files(df.repartition(4), str(tmp_path / "files"), tokenizer, 2)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.doc_id)
    encoder, start = WordEncoder(tokenizer), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == encoder.whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    write_token_files(df.limit(0), str(tmp_path / "none"), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
