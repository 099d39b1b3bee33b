"""Packing of documents into training sequences whose lengths are powers of two.

Every document is cut into pieces by the binary digits of its token count: 4096, 4096, 512, 8, 1 tokens, say. Each
piece is a sequence of its own, so no sequence crosses documents and none needs padding. Sequences of one length form a
bucket and have consecutive ids, so a training batch is a run of ids from one bucket.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.bpe import slices
from salesmart.llm.words import gathered, in_small_batches
from salesmart.operators.storage import materialize, new_run_dir

#: Tokens in the longest sequences; a power of two.
LONGEST = 4096

#: The id that ends every document.
END_ID = 2

#: Words and pieces of words whose ids a worker remembers.
REMEMBERED = 1_000_000

#: Text that is encoded in one go.
BYTES_IN_A_BATCH = 16 << 20

#: Words of these characters take a short way: no Unicode normalisation changes them, and ``PLAIN_PIECES`` cuts them as the tokenizer does.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class TokenIds(dict):
    """Token ids of words and of the pieces within which the tokenizer merges, as little-endian bytes.

    The tokenizer drops white space and merges nothing across it, so the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # strings that look like special tokens are ordinary text
        self.merged = self.tokenizer.model.tokenize
        self.spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str) -> bytes:
        pieces = PLAIN_PIECES.findall(part.lower()) if PLAIN.fullmatch(part) else None
        if pieces is None:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<i4").tobytes()
        elif pieces == [part]:
            tokens = self.merged(part if part.isascii() else self.spelled(part)[0][0])
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        else:
            ids = b"".join([self[piece] for piece in pieces])
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = ids
        return ids

    def of_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; each different word is looked up once."""
        # The tokenizer ignores the case of letters and cuts between a letter and a sign anyway; this leaves fewer different words.
        parted = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), "([a-z])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(parted)
        words = split.flatten().dictionary_encode()
        found = list(map(self.__getitem__, words.dictionary.to_pylist()))
        ids = np.frombuffer(b"".join(found), "<i4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = words.indices.to_numpy(zero_copy_only=False)
        starts, n = (np.cumsum(sizes) - sizes)[at], sizes[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        flat = ids[np.repeat(starts - ends[:-1], n) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *pc.list_value_length(split).to_pylist()])]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=1)
def token_ids(tokenizer: str) -> TokenIds:
    """One table for each worker process and tokenizer."""
    return TokenIds(tokenizer)


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """``tokens`` as a sum of powers of two, the greatest first and none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length(), -1, -1) if rest >> k & 1]


def pieces(docs: DataFrame, tokenizer_path: str, longest: int, end_id: int) -> DataFrame:
    """The pieces of each document, with the task that cut them and their place among its pieces of that length."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<i4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task, cut = token_ids(tokenizer.value), TaskContext.get().partitionId(), {}
        for batch in gathered(batches, BYTES_IN_A_BATCH):
            for some in slices(batch, "text", 2 * BYTES_IN_A_BATCH):
                rows, ids = [], []
                for doc_id, coded in zip(some.column("doc_id").to_pylist(), table.of_texts(some.column("text"))):
                    coded, start = np.append(coded, end), 0
                    for length in piece_lengths(len(coded), longest):
                        piece = coded[start : start + length]
                        rows.append((doc_id, start, length, zlib.crc32(piece), len(coded), task, cut.get(length, 0)))
                        ids.append(piece)
                        cut[length] = cut.get(length, 0) + 1
                        start += length
                columns = list(zip(*rows)) or [()] * 7
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                flat = pa.array(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(ends, flat)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place", "ids"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, place long, ids array<int>")


def pack(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids_crc32, doc_tokens, ids and sequence_id.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. ``start`` counts the document's tokens before
    the piece, ``doc_tokens`` all of them with the ``end_id`` that closes each document. ``sequence_id`` counts from 0,
    the longest sequences first. A missing or empty text is its end id alone. Rows that repeat or lack a doc_id are
    packed like any other. An empty table gives no sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    cut = materialize(pieces(docs, tokenizer_path, longest, end_id), f"{new_run_dir(docs.sparkSession, 'packing')}/pieces")
    # One row per task and length, whatever the number of documents.
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    longer = counts.groupBy(F.col("length").alias("longer")).agg(F.sum("n").alias("m"))
    starts = counts.select("length").distinct().join(F.broadcast(longer), F.col("longer") > F.col("length"), "left").groupBy("length").agg(F.coalesce(F.sum("m"), F.lit(0)).alias("first"))
    offsets = counts.select("length", "task", before.alias("before")).join(F.broadcast(starts), "length")
    return cut.join(F.broadcast(offsets), ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("first") + F.col("before") + F.col("place")).alias("sequence_id"))


def document_sequences(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids.

    ``tokenizer_path`` defaults to the word-level BPE in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
