"""Concatenate-and-cut packing of tokenised documents into fixed windows.

The corpus becomes one stream of token ids that is cut every `window` ids, so
only the very last sequence is short.  A first pass tokenises each document
once and notes its offset inside its partition; prefix sums over the partition
totals then give every document a global offset, and a second pass cuts the
stored ids at the window borders.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

WINDOW = 2048
END_ID = 1

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_DOUBLE_SPACE = re.compile(r"\s\s")

#: White space that the look-ahead of the general pattern would have to walk back over too often.
_LONG_SPACE = re.compile(r"\s{100000}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def _encoders(tokenizer_file: str):
    """Two encoders over the file's vocabulary: for texts without and with runs of white space.

    The general split pattern needs a look-ahead only where white space
    repeats; without it the same pieces are found faster.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", ())}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return [
        tiktoken.Encoding(name, pat_str=_WORDS + end, mergeable_ranks=ranks, special_tokens={})
        for name, end in (("single-spaced", r"|\s+"), ("any", r"|\s+(?!\S)|\s+"))
    ]


@lru_cache(maxsize=2)
def _added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that the file adds to its vocabulary, which stand for themselves wherever a text holds them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", ())}


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def encode(text: str, tokenizer_file: str) -> list[int]:
    """Token ids of a text under a byte-level BPE tokenizer file.

    The few texts that hold an added token or very long white space go through the tokenizers library, which knows
    the rules of such tokens and takes any text; for all others the encoders here give the same ids faster.
    """
    spaced = bool(_DOUBLE_SPACE.search(text))
    if any(token in text for token in _added_tokens(tokenizer_file)) or spaced and _LONG_SPACE.search(text):
        return _tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids
    return _encoders(tokenizer_file)[spaced].encode_ordinary(text)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and its place in its partition.

    Returns doc_id, ids (little-endian unsigned ids of 2 bytes, or of 4 where the
    tokenizer has larger ids), n_tokens, part and local_start.  A null text
    is empty; each document ends with end_id.
    """
    wide = _largest_id(tokenizer_file) > 0xFFFF

    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                rows = batch.slice(lo, 1024)
                ids = [
                    np.array([*encode(text or "", tokenizer_file), end_id], np.uint32 if wide else np.uint16)
                    for text in rows.column("text").to_pylist()
                ]
                counts = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array(counts),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(starts),
                    ],
                    ["doc_id", "ids", "n_tokens", "part", "local_start"],
                )

    schema = "doc_id long, ids binary, n_tokens long, part int, local_start long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _largest_id(tokenizer_file: str) -> int:
    with open(tokenizer_file, encoding="utf-8") as f:
        ids = json.load(f)["model"]["vocab"].values()
    return max([*ids, *_added_tokens(tokenizer_file).values()])


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut the token stream of all documents into windows of `window` ids.

    Returns one row per piece of a document inside one sequence: doc_id,
    start (ids of the document before the piece), length, ids (the piece's ids as
    array), doc_tokens, sequence_id and offset in the sequence.  Each id lies in
    exactly one piece.  Null and empty texts hold only the end id; an empty table
    gives no rows.
    """
    tokens = materialize(tokenize(docs, tokenizer_file, end_id), "token-ids")
    width = 4 if _largest_id(tokenizer_file) > 0xFFFF else 2
    totals = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    bases = np.zeros(totals[-1][0] + 1 if totals else 0, np.int64)
    bases[[part for part, _ in totals]] = np.cumsum([0, *(total for _, total in totals)])[:-1]

    def cut(batches):
        for batch in batches:
            first = bases[batch.column("part").to_numpy()] + batch.column("local_start").to_numpy()
            counts = batch.column("n_tokens").to_numpy(zero_copy_only=False)
            pieces = (first + counts - 1) // window - first // window + 1
            row = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // window + nth
            begin = np.maximum(sequence * window, first[row])
            end = np.minimum((sequence + 1) * window, first[row] + counts[row])
            start = begin - first[row]
            stored = batch.column("ids")
            ids, held, values = [], -1, None
            for r, s, n in zip(row.tolist(), start.tolist(), (end - begin).tolist(), strict=True):
                if r != held:
                    held, values = r, np.frombuffer(stored[r].as_buffer(), f"<u{width}")
                ids.append(values[s : s + n].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(start),
                    pa.array(end - begin),
                    pa.array(ids, pa.binary()),
                    pa.array(counts[row]),
                    pa.array(sequence),
                    pa.array(begin - sequence * window),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return tokens.mapInArrow(cut, schema)


def piece_ids(piece: bytes) -> list[int]:
    """The ids of a packed piece."""
    return np.frombuffer(piece, "<u4").tolist()


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by the CRC-32 of their little-endian 32-bit form."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*names)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences, one row per piece."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return with_checksum(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
