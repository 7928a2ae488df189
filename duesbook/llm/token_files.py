"""Token ids of a corpus, compressed in files that decode in parallel.

The documents are ordered by id and cut into blocks of whole documents, one row each.  All
blocks share one table of how frequent each token id is, and each is compressed on its own
with range asymmetric numeral systems: token ``i`` of a block belongs to lane ``i % LANES``,
each lane is one coder state, and all lanes write into one stream of 32-bit words.

Every ``CHECKPOINT_STEPS`` tokens of a lane, the states of all lanes and the place in the
stream are kept.  Decoding can start at any of these checkpoints, so a reader decodes all
sections of a block at once, or only those it needs.  A checksum guards each section.

A folder of token files holds ``frequencies`` (token_id, share) and ``blocks``.  Spark writes
both as Parquet, uncompressed, since the stream cannot shrink further.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from duesbook.llm.common import read
from duesbook.workspace import new_output_dir

MODEL_FILE = "word_bpe_49k.json"
END_ID = 2
# Shares of the token ids add up to 2 ** SHARE_BITS, which also bounds the size of a vocabulary.
SHARE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256
# A block is closed once it holds this many tokens.
BLOCK_TOKENS = 1 << 20
# Different words whose ids are remembered by a task.
WORDS_KEPT = 1_200_000
TEXTS_AT_ONCE = 256

_LOW = np.uint64(1 << 31)  # states stay between 2 ** 31 and 2 ** 63
_WORD = np.uint64(32)
_BITS = np.uint64(SHARE_BITS)

# ``position`` is the place of a block's first token within its part; a part is what one task wrote.
BLOCK_TYPE = ("part int, position long, doc_ids array<long>, lengths array<long>, stream binary, "
              "states binary, places array<long>, checksums array<long>")


class WordEncoder:
    """Token ids of texts, looked up word by word.

    The tokenizer drops white space and never joins signs across it, so a text's ids are those
    of its words one after another; each different word is tokenized once.
    """

    def __init__(self, model: str, end_id: int, kind: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = np.dtype(kind)
        self.end = np.array([end_id], dtype=kind).tobytes()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            coded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, dtype=self.kind).tobytes()
            lengths = np.bincount(np.array(coded.word_ids, dtype=np.int64), minlength=len(new))
            ends = np.cumsum(lengths * self.kind.itemsize).tolist()
            self.known.update((w, ids[a:b]) for w, a, b in zip(new, [0, *ends], ends))
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


_encoders: dict[tuple, WordEncoder] = {}


def _encoder(*settings) -> WordEncoder:
    """One encoder for all tasks of a worker process, so words stay known."""
    if settings not in _encoders:
        _encoders.clear()
        _encoders[settings] = WordEncoder(*settings)
    return _encoders[settings]


def token_ids(docs: DataFrame, model: str, text: str = "text", end_id: int = END_ID, kind: str = "<u4") -> DataFrame:
    """Each row's doc_id and ``ids``: its token ids as numbers of ``kind``, the end id last.

    ``model`` is the tokenizer's description in JSON.  Null and empty texts have the end id alone.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model, end_id, kind)
        for batch in batches:
            out = []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                out += encoder.encode([t or "" for t in batch.iloc[i:i + TEXTS_AT_ONCE]])
            yield pd.Series(out, dtype=object)

    return docs.select("doc_id", encode(text).alias("ids"))


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to whole numbers that add up to 2 ** SHARE_BITS, at least 1 for each id that occurs."""
    occurs = counts > 0
    if not occurs.any():
        return np.zeros(len(counts), dtype=np.uint64)
    free = (1 << SHARE_BITS) - int(occurs.sum())
    if free < 0:
        raise ValueError(f"more than {1 << SHARE_BITS} different token ids")
    scaled = np.floor(counts * (free / counts.sum())).astype(np.int64) + occurs
    scaled[np.argmax(scaled)] += (1 << SHARE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


class Coder:
    """Compresses and restores token ids under one table of shares."""

    def __init__(self, table: np.ndarray):
        self.share = table
        self.first = np.cumsum(table, dtype=np.uint64) - table
        self.token_at = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """(stream, states at each section's start, where each section starts in the stream).

        Coding goes from the last token to the first, so that decoding can go forwards.
        """
        share, first = self.share[ids], self.first[ids]
        limit = share << np.uint64(63 - SHARE_BITS)
        x = np.full(LANES, _LOW)
        stream, written, states, places = [], 0, [], []
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):
            at = slice(step * LANES, min((step + 1) * LANES, len(ids)))
            lanes, f = x[:at.stop - at.start], share[at]
            full = lanes >= limit[at]
            if full.any():
                words = (lanes[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
                stream.append(words)
                written += len(words)
                lanes[full] >>= _WORD
            whole, rest = np.divmod(lanes, f)
            lanes[:] = (whole << _BITS) + rest + first[at]
            if step % CHECKPOINT_STEPS == 0:
                states.append(x.astype("<u8"))
                places.append(written)
        joined = np.concatenate(stream[::-1]) if stream else np.zeros(0, "<u4")
        return joined, np.array(states[::-1]), [written - p for p in places[::-1]]

    def decode(self, stream: np.ndarray, states: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` tokens of neighbouring sections, all sections in step with each other."""
        x, at = states.astype(np.uint64), np.array(places, dtype=np.int64)
        out = np.zeros((len(x), CHECKPOINT_STEPS, LANES), dtype=np.uint32)
        section = CHECKPOINT_STEPS * LANES
        for step in range(min(CHECKPOINT_STEPS, -(-n // LANES))):
            if len(x) > 1 and (len(x) - 1) * section + step * LANES >= n:  # the last section has ended
                x, at = x[:(n - step * LANES - 1) // section + 1], at[:(n - step * LANES - 1) // section + 1]
            slot = x & np.uint64((1 << SHARE_BITS) - 1)
            token = self.token_at[slot]
            out[:len(x), step] = token
            x = self.share[token] * (x >> _BITS) + slot - self.first[token]
            empty = x < _LOW
            last = n - ((len(x) - 1) * section + step * LANES)
            empty[-1, max(last, 0):] = False
            order = np.cumsum(empty, axis=1)
            words = stream[(at[:, None] + order - 1)[empty]]
            x[empty] = (x[empty] << _WORD) | words
            at = at + order[:, -1]
        return out.reshape(-1)[:n]


def _checksums(stream: np.ndarray, states: np.ndarray, places: list[int]) -> list[int]:
    ends = [*places[1:], len(stream)]
    return [crc32(stream[a:b], crc32(state)) for state, a, b in zip(states, places, ends)]


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int = END_ID) -> None:
    """Write the token ids of all documents in ascending order of ``doc_id``.

    Null ids come first.  Rows that share an id stay separate, in a fixed order.
    """
    spark = docs.sparkSession
    coded = new_output_dir(spark, "token_ids")
    kind = "<u2" if max(Tokenizer.from_str(model).get_vocab_size(), end_id) < 1 << 16 else "<u4"
    token_ids(docs, model, end_id=end_id, kind=kind).withColumn("copy", F.xxhash64("ids")).write.parquet(coded)
    rows = spark.read.parquet(coded)
    counts = token_counts(rows, kind)
    table = shares(counts)
    listed = [(int(i), int(table[i])) for i in np.flatnonzero(table)]
    spark.createDataFrame(listed, "token_id int, share int").coalesce(1).write.parquet(f"{folder}/frequencies")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, position = Coder(table), 0
        held: list[tuple[int, np.ndarray]] = []

        def block(part: int) -> pd.DataFrame:
            stream, states, places = coder.encode(np.concatenate([ids for _, ids in held]))
            return pd.DataFrame([{
                "part": part, "position": position, "doc_ids": [d for d, _ in held], "lengths": [len(ids) for _, ids in held],
                "stream": stream.tobytes(), "states": states.tobytes(), "places": places,
                "checksums": _checksums(stream, states, places)}])

        part = n = 0
        for batch in batches:
            for part, doc_id, ids in zip(batch["part"], batch["doc_id"], batch["ids"]):
                held.append((None if pd.isna(doc_id) else int(doc_id), np.frombuffer(ids, kind)))
                n += len(held[-1][1])
                if n >= BLOCK_TOKENS:
                    yield block(part)
                    position, n = position + n, 0
                    held.clear()
        if held:
            yield block(part)

    (rows.repartitionByRange("doc_id", "copy").sortWithinPartitions("doc_id", "copy")
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .mapInPandas(pack, BLOCK_TYPE).write.option("compression", "none").parquet(f"{folder}/blocks"))


def token_counts(rows: DataFrame, kind: str) -> np.ndarray:
    """How often each token id stands in the column ``ids``; as many rows as the vocabulary has ids."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield pd.DataFrame({"token_id": held, "n": total[held]})

    found = (rows.select("ids").mapInPandas(count, "token_id long, n long")
             .groupBy("token_id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(found["token_id"].max()) + 1 if len(found) else 0, dtype=np.int64)
    counts[found["token_id"]] = found["n"]
    return counts


def read_token_files(spark: SparkSession, folder: str, first_id: int | None = None,
                     last_id: int | None = None) -> DataFrame:
    """(doc_id, start, ids) per document: how many tokens stand before it, and its token ids as
    little-endian 32-bit numbers.

    With ``first_id`` and ``last_id``, only documents with ids between them are decoded.
    """
    listed = spark.read.parquet(f"{folder}/frequencies").toPandas()
    table = np.zeros(int(listed["token_id"].max()) + 1 if len(listed) else 0, dtype=np.uint64)
    table[listed["token_id"]] = listed["share"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per part, so this window and the broadcast stay small.
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(length).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before"))
    if first_id is not None:
        blocks = blocks.where(F.element_at("doc_ids", -1) >= first_id)
    if last_id is not None:
        blocks = blocks.where(F.coalesce(F.element_at("doc_ids", 1), F.lit(last_id)) <= last_id)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(table)
        for batch in batches:
            for block in batch.itertuples():
                yield decoded_documents(coder, block, first_id, last_id)

    return blocks.join(F.broadcast(parts), "part").mapInPandas(unpack, "doc_id long, start long, ids binary")


def decoded_documents(coder: Coder, block, first_id: int | None, last_id: int | None) -> pd.DataFrame:
    """The documents of one block within the bounds; only sections that hold them are decoded."""
    doc_ids, lengths = pd.array(block.doc_ids, dtype="Int64"), np.asarray(block.lengths)
    ends = np.cumsum(lengths)
    wanted = np.ones(len(lengths), dtype=bool)
    if first_id is not None:
        wanted &= (doc_ids >= first_id).fillna(False).astype(bool)
    if last_id is not None:
        wanted &= (doc_ids <= last_id).fillna(False).astype(bool)
    at = np.flatnonzero(wanted)
    if not len(at):
        return pd.DataFrame({"doc_id": doc_ids[:0], "start": ends[:0], "ids": []})
    section = CHECKPOINT_STEPS * LANES
    low, high = int(ends[at[0]] - lengths[at[0]]) // section, -(-int(ends[at[-1]]) // section)
    stream, places = np.frombuffer(block.stream, "<u4"), list(block.places)
    states = np.frombuffer(block.states, "<u8").reshape(-1, LANES)
    if _checksums(stream, states, places)[low:high] != list(block.checksums)[low:high]:
        raise ValueError(f"damaged token block: part {block.part}, first token {block.position}")
    ids = coder.decode(stream, states[low:high], places[low:high], min(int(ends[-1]), high * section) - low * section)
    shift = low * section
    return pd.DataFrame({
        "doc_id": doc_ids[at], "start": block.tokens_before + block.position + ends[at] - lengths[at],
        "ids": [ids[ends[i] - lengths[i] - shift:ends[i] - shift].astype("<u4").tobytes() for i in at]})


def default_model() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_root: str) -> DataFrame:
    """Write every document's tokens to files and list them as read back, with checksums."""
    folder = new_output_dir(spark, "token_files")
    write_token_files(read(spark, data_root, "documents"), folder, default_model())
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
