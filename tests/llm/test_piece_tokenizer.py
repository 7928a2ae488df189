import random

import pytest
import sentencepiece

from duesbook.llm import piece_tokenizer as T


@pytest.fixture(scope="module")
def tools():
    pieces = T.Pieces.load(T.default_model())
    return T.Encoder(pieces), T.Decoder(pieces), sentencepiece.SentencePieceProcessor(model_file=T.default_model())


TEXTS = ["", "a", " a", "a  b ", "   ", "tab\tx\r\ny", "é ü 漢字 😀 x", "a b", "\x00a\x00", "ﬁ <s> <0x0A>",
         "Hello,   World!!! 123456 foo_bar http://www.example.com/a?b=c&d", "a" * 5000, "=" * 70]


def test_same_pieces_as_the_library(tools):
    encoder, decoder, library = tools
    rng = random.Random(1)
    syllables = ["the", "in", "tion", "ou", "é", "ß", "Er", "st", ".", ",", "\n", " ", " ", "  ", "9", "▁"]
    texts = TEXTS + ["".join(rng.choices(syllables, k=rng.randint(1, 200))) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert decoder.decode(ids.tolist()) == text.replace("▁", " ")
    assert [i.tolist() for i in encoder.encode(texts[:5])] == library.encode(texts[:5])
    assert encoder.encode([]) == []


def test_round_trip_of_a_table(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    coded = T.encode_texts(docs, T.default_model())
    back = T.decode_pieces(coded, T.default_model()).select("doc.doc_id", "doc.pieces", "text", "restored").collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, t or "") for i, t, _ in rows)
    assert all(r.restored for r in back)
    assert T.encode_texts(docs.where("false"), T.default_model()).count() == 0


def test_rows_keep_their_own_pieces(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(900)], "doc_id long, text string").coalesce(1)
    back = T.decode_pieces(T.encode_texts(docs, T.default_model()), T.default_model())
    assert back.where("text != doc.text or not restored").count() == 0 and back.count() == 900
