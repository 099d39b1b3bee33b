"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.words import in_small_batches

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of the split pattern runs from a visible character into white space, and what follows
#: such a place is matched the same whether or not the text before it is there.
SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")

#: White space too long for the split pattern's matcher. The pattern takes such a run as one piece, but for its last
#: character if more text follows.
LONG_SPACE = regex.compile(r"(?<!\s)\s{10000,}+")

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000


def read_ranks(path: str) -> bytes:
    """The rank file's content; it is read where the job is planned and travels to the tasks (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoder for each worker process and rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def parts_of(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at safe places after ``size`` characters or more; where there is none, the part runs on."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def ids_of(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    found, start, text = [], 0, text or ""
    for space in LONG_SPACE.finditer(text):
        found += [encoder.encode_to_numpy(part, disallowed_special=()) for part in parts_of(text[start : space.start()])]
        end = space.end() - (space.end() < len(text))
        found.append(np.array(encoder._encode_single_piece(text[space.start() : end]), np.uint32))
        start = end
    found += [encoder.encode_to_numpy(part, disallowed_special=()) for part in parts_of(text[start:])]
    return np.concatenate(found) if len(found) > 1 else found[0]


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds ``ids``, the token ids of the whole ``text``; a missing or empty text has none.

    Strings that look like special tokens are ordinary text. A column named like ``ids`` is replaced.
    """
    docs, ranks = in_small_batches(docs).drop(ids), docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            for part in slices(batch, text):
                found = [ids_of(encoder, t) for t in part.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)
                yield with_column(part, ids, pa.ListArray.from_arrays(ends, flat))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds ``out``, the raw bytes that ``ids`` stand for; missing ids give no bytes.

    Bytes and not text, as a cut sequence of ids may end within a character. A column named like ``out`` is replaced.
    """
    docs, ranks = in_small_batches(docs).drop(out), docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            for part in slices(batch, ids):
                yield with_column(part, out, pa.array([encoder.decode_bytes(x or []) for x in part.column(ids).to_pylist()], pa.binary()))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(out, T.BinaryType())]))


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``most`` bytes, so that long rows don't add up in memory."""
    each = max(1, int(batch.num_rows * most / max(batch.column(column).nbytes, most)))
    for start in range(0, batch.num_rows, each):
        yield batch.slice(start, each)


def document_tokens(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    ``ranks_path`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or default_ranks()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks_path).drop("text"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
