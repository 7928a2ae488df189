import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from duesbook.llm import token_files as T


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5_000, 262_144, 262_145, 600_001])
@pytest.mark.parametrize("kinds", [1, 3, 40_000])
def test_coder_round_trip(n, kinds):
    rng = np.random.default_rng(n + kinds)
    ids = np.minimum(rng.geometric(5 / kinds if kinds > 5 else 0.9, n), kinds - 1).astype("<u4")
    coder = T.Coder(T.shares(np.bincount(ids, minlength=kinds)))
    stream, states, places = coder.encode(ids)
    assert (coder.decode(stream, states, places, n) == ids).all()
    section = T.CHECKPOINT_STEPS * T.LANES
    for s in range(len(places)):  # every checkpoint is a place to start from
        found = coder.decode(stream, states[s:s + 1], places[s:s + 1], min(n - s * section, section))
        assert (found == ids[s * section:(s + 1) * section]).all()
    counts = np.bincount(ids)
    if n > 100_000 and kinds > 1:  # within two hundredths of the entropy, states aside
        share = counts[counts > 0] / n
        assert stream.nbytes * 8 < -(share * np.log2(share)).sum() * n * 1.02 + LANE_BITS


LANE_BITS = 64 * T.LANES


def test_shares_add_up():
    counts = np.array([0, 1, 10 ** 12, 5, 0, 3])
    table = T.shares(counts)
    assert table.sum() == 1 << T.SHARE_BITS and ((table > 0) == (counts > 0)).all()


def words(rng, n):
    signs = ["hello", "World,", "it's", "naïve", "Été", "Σίσυφος ΟΔΟΣ", "42nd", "  ", "\n", "<|endoftext|>",
             "a<|startoftext|>b", "日本語", "\x1f", " x", "̈", "don't!!", "\U0001f600", "\x00"]
    return " ".join(rng.choice(signs) for _ in range(n))


def test_files_hold_the_library_ids(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    texts = [(i * 3 - 50, words(rng, rng.choice([0, 1, 5, 50, 800]))) for i in range(300)]
    texts += [(2_000, None), (2_001, ""), (None, "no id"), (100, "a copy"), (100, "a copy"), (5_000, words(rng, 9_000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string").repartition(4)
    T.write_token_files(docs, str(tmp_path / "t"), T.default_model())
    got = sorted(T.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_str(T.default_model())
    expected = sorted(((i is not None, i or 0, np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
                       for i, t in texts))
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in got) == expected
    assert [r.doc_id or -10 ** 9 for r in got] == sorted(r.doc_id or -10 ** 9 for r in got)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    some = T.read_token_files(spark, str(tmp_path / "t"), 90, 130).collect()
    assert sorted(some) == sorted(r for r in got if r.doc_id is not None and 90 <= r.doc_id <= 130)


def test_damage_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string")
    T.write_token_files(docs, str(tmp_path / "t"), T.default_model())
    block = spark.read.parquet(str(tmp_path / "t" / "blocks")).toPandas().iloc[0].copy()
    block["tokens_before"] = 0
    table = spark.read.parquet(str(tmp_path / "t" / "frequencies")).toPandas()
    shares = np.zeros(table["token_id"].max() + 1, dtype=np.uint64)
    shares[table["token_id"]] = table["share"]
    coder = T.Coder(shares)
    assert len(T.decoded_documents(coder, block, None, None)) == len(block["doc_ids"])
    block["states"] = bytes([block["states"][0] ^ 1]) + block["states"][1:]
    with pytest.raises(ValueError, match="damaged"):
        T.decoded_documents(coder, block, None, None)


def test_empty_table(spark, tmp_path):
    T.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), T.default_model())
    assert T.read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_listed_columns(spark, tmp_path):
    spark.createDataFrame([(8, "two words"), (3, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(T.document_tokens(spark, str(tmp_path)).collect())
    ids = Tokenizer.from_str(T.default_model()).encode("two words", add_special_tokens=False).ids + [2]
    assert [tuple(r) for r in rows] == [
        (3, 0, 1, zlib.crc32(np.array([2], "<u4").tobytes())), (8, 1, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))]
