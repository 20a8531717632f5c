"""Pack tokenised documents into training sequences of a fixed length.

A document's full-length blocks are sequences as they are.  What remains of
each document is packed by first-fit decreasing within groups of documents
dealt at random; a tournament tree over the sequences' free space finds the
first one that fits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from flock.operators.common import materialize
from flock.session import run_folder

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
DOCS_PER_GROUP = 4000
TOKENIZER = "byte_bpe_50k.json"
_KEPT_WORDS, _KEPT_LENGTH = 1 << 18, 64
_CHUNK_BYTES = 8 << 20  # text that is encoded at a time; a longer text is a chunk of its own
_BYTES = 4  # of a token id


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags for bytes in any of the ranges, both ends included."""
    values = np.arange(256)
    return np.logical_or.reduce([(values >= low) & (values <= high) for low, high in ranges])


_LETTER = _byte_set((0x41, 0x5A), (0x61, 0x7A))
_VISIBLE = _byte_set((0x21, 0x7E))
_MARK = _VISIBLE & ~_LETTER & ~_byte_set((0x30, 0x39))
# First bytes of two-byte characters, none of which is white space.
_LEAD = _byte_set((0xC3, 0xDF))


def _may_cut(raw: np.ndarray) -> np.ndarray:
    """For each byte from the third on, whether a text can be cut before it without changing its tokens.

    No token of a byte-level BPE reaches over a single space between two words,
    which belongs to the second, or from a letter to the mark after it.
    """
    before, here, after = raw[1:-1], raw[2:], np.append(raw[3:], 0)
    visible = _VISIBLE[before] | ((before >= 0x80) & _LEAD[raw[:-2]])
    return (here == 0x20) & visible & (_VISIBLE[after] | _LEAD[after]) | _MARK[here] & _LETTER[before]


class Encoder:
    """Token ids of texts by a byte-level BPE of the tokenizers library.

    Texts are cut into words, each different word is encoded once, and those of
    frequent short ones are remembered.  Names of special tokens within a text
    are ordinary text.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        model = tokenizer.model
        # The tokenizer's own printable stand-in for each byte.
        stand_ins = {i: c for i, c in enumerate(bytes(range(256)).decode("latin-1"))}
        for shift, i in enumerate(i for i in range(256) if not (33 <= i <= 126 or 161 <= i <= 172 or i >= 174)):
            stand_ins[i] = chr(256 + shift)

        def word_ids(word: str) -> list[int]:
            if word.removeprefix(" ").isalpha():  # one word for the tokenizer, too
                return [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(stand_ins))]
            return tokenizer.encode(word, add_special_tokens=False).ids

        self.word_ids, self.frequent = word_ids, lru_cache(_KEPT_WORDS)(word_ids)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, lowest first."""
        sizes = np.cumsum([len(t) for t in texts], dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // _CHUNK_BYTES)) + 1), len(texts)]
        return [ids for start, end in zip(cuts, cuts[1:]) for ids in self._encode(texts[start:end])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        held = pa.array(texts, pa.large_string())
        ends = np.frombuffer(held.buffers()[1], np.int64)[:len(texts) + 1] if texts else np.zeros(1, np.int64)
        if ends[-1] == 0:
            return [b""] * len(texts)
        raw = np.frombuffer(held.buffers()[2], np.uint8)[:ends[-1]]
        cut = np.zeros(len(raw) + 1, bool)
        if len(raw) > 2:
            cut[2:-1] = _may_cut(raw)
        cut[ends] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw)).dictionary_encode()
        ids = [self.frequent(w) if len(w) <= _KEPT_LENGTH else self.word_ids(w) for w in pieces.dictionary.to_pylist()]
        lengths = np.array([len(x) for x in ids], np.int64)
        first = np.cumsum(lengths) - lengths
        codes = pieces.indices.to_numpy()
        own = lengths[codes]
        before = np.concatenate([[0], np.cumsum(own)])
        at = np.repeat(first[codes] - before[:-1], own) + np.arange(before[-1])
        tokens = np.fromiter(chain.from_iterable(ids), "<u4", int(lengths.sum()))[at].tobytes()
        bounds = before[np.searchsorted(starts, ends)] * _BYTES
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:])]


@cache
def load_encoder(path: str | None = None) -> Encoder:
    """The encoder of a tokenizer file, by default ``TOKENIZER`` in the folder that TOKENIZER_DIR names."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


class FirstFit:
    """The free space of up to ``size`` sequences, as a tournament tree: each node holds the most free below it."""

    def __init__(self, size: int, capacity: int) -> None:
        self.leaves = 1 << max(size - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Put a piece into the first sequence with room for it, and return that sequence's index."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        free[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start within the item, length), none longer than ``capacity``.

    After first-fit decreasing, the emptiest sequences are cut up to fill the
    gaps in the fullest, so that at most one sequence is left unfilled.
    """
    tree = FirstFit(len(lengths), capacity)
    sequences: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        if lengths[item]:
            at = tree.place(lengths[item])
            if at == len(sequences):
                sequences.append([])
            sequences[at].append((item, 0, lengths[item]))
    sequences.sort(key=lambda pieces: -sum(length for _, _, length in pieces))
    for at, pieces in enumerate(sequences):
        gap = capacity - sum(length for _, _, length in pieces)
        while gap and at < len(sequences) - 1:
            item, start, length = sequences[-1].pop()
            moved = min(gap, length)
            pieces.append((item, start + length - moved, moved))
            if moved < length:
                sequences[-1].append((item, start, length - moved))
            if not sequences[-1]:
                sequences.pop()
            gap -= moved
    return sequences


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """One row per piece of a document: its id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids, four bytes each with the lowest byte
    first.  Every document ends with the id ``SEPARATOR``, which ``doc_tokens``
    counts; a null or empty text has only that.  ``offset`` is the piece's
    place in its sequence, without gaps from 0.  Repeated rows and null ids
    are packed like any others; further columns are not read.
    """
    spark = docs.sparkSession
    separator = SEPARATOR.to_bytes(_BYTES, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, before = load_encoder(tokenizer), 0
        for batch in batches:
            ids = [x + separator for x in encoder([t if isinstance(t, str) else "" for t in batch["text"]])]
            tokens = np.array([len(x) // _BYTES for x in ids], np.int64)
            blocks = tokens // sequence_tokens
            yield pd.DataFrame({"id": batch["id"], "ids": ids, "doc_tokens": tokens, "blocks": blocks,
                                "before": before + np.cumsum(blocks) - blocks})
            before += int(blocks.sum())

    id_field = T.StructField("id", docs.schema[id_col].dataType)
    counts = [T.StructField(name, T.LongType()) for name in ("doc_tokens", "blocks", "before")]
    tokens = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInPandas(encode, T.StructType([id_field, T.StructField("ids", T.BinaryType()), *counts])))
    # Written once with its numbering, which then is the same for every reader.
    tokens = materialize(tokens.withColumns({"part": F.spark_partition_id().cast("long"),
                                             "row": F.monotonically_increasing_id()}), run_folder(spark, "tokens"))
    size = sequence_tokens * _BYTES
    piece = f"substring(ids, cast({{}} * {size} + 1 as int), {size})"
    # Whole blocks get odd sequence numbers, packed sequences even ones.
    whole = (tokens.filter("blocks > 0").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("id", F.expr(f"block * {sequence_tokens}").alias("start"), F.expr(piece.format("block")).alias("ids"),
                     "doc_tokens", F.expr("((part << 33) + before + block) * 2 + 1").alias("sequence_id"),
                     F.lit(0).cast("long").alias("offset")))
    groups = max(1, -(-tokens.count() // docs_per_group))
    rest = (tokens.filter(f"doc_tokens > blocks * {sequence_tokens}")
            .select("id", F.expr(f"blocks * {sequence_tokens}").alias("start"), F.expr(piece.format("blocks")).alias("ids"),
                    "doc_tokens", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")))

    columns, schema = whole.columns, whole.schema

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        ids, first = rows["ids"].to_numpy(), rows["start"].to_numpy()
        group, found = int(rows["group"].iloc[0]), []
        for number, pieces in enumerate(pack([len(x) // _BYTES for x in ids], sequence_tokens)):
            offset = 0
            for item, start, length in pieces:
                found.append((item, first[item] + start, ids[item][start * _BYTES: (start + length) * _BYTES],
                              ((group << 32) + number) * 2, offset))
                offset += length
        out = pd.DataFrame(found, columns=["item", "start", "ids", "sequence_id", "offset"])
        own = rows[["id", "doc_tokens"]].iloc[out.pop("item")].reset_index(drop=True)
        return pd.concat([own, out], axis=1)[columns]

    packed = rest.groupBy("group").applyInPandas(pack_group, schema)
    return whole.union(packed).select(
        F.col("id").alias(id_col), "start", F.expr(f"cast(octet_length(ids) div {_BYTES} as long)").alias("length"),
        "ids", "doc_tokens", "sequence_id", "offset")
