"""Packing token sequences under several limits at once.

Training examples are cut into pieces of at most one sequence length, and the pieces are
placed into sequences that must stay within a number of tokens, of segments and of tokens
that bear loss.  Sequences are filled one after another.  The next piece is the one whose
needs match best what the sequence has left: the largest dot product of the piece's vector
of needs with the vector of free room, each limit weighted by how scarce it is.

Tokens are counted, cut and packed within the task that reads the texts, so nothing is
shuffled.  Sequences that did not fill well are topped up with parts cut from the emptiest ones, so only
the last sequence of a task can stay short.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.tables import read_table

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = 0
POOL_PIECES = 4096
WELL_FILLED = 0.995


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer JSON file; gives the ids that file's own library gives."""
    with open(path, encoding="utf-8") as handle:
        spec = json.load(handle)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def fill_sequences(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Place items (one row of needs each) into sequences; returns the items of each sequence.

    An item must fit into an empty sequence.  Ties go to the earlier item.
    """
    share = needs / limits
    scarce = share.mean(axis=0) if len(share) else share.sum(axis=0)
    left = np.ones(len(needs), dtype=bool)
    out = []
    full = needs[:, 0] >= limits[0]
    for i in np.flatnonzero(full):
        out.append([int(i)])
    left[full] = False
    # Larger items first, so that one look finds the best among those that fit.
    order = np.lexsort((np.arange(len(needs)), -share @ scarce))
    order = order[left[order]]
    rows, size = needs[order], share[order]
    while len(order):
        free, taken = limits.astype(np.int64).copy(), []
        open_items = np.ones(len(order), dtype=bool)
        while True:
            fits = open_items & (rows <= free).all(axis=1)
            if not fits.any():
                break
            match = np.where(fits, size @ (scarce * free / limits), -1.0)
            best = int(match.argmax())
            taken.append(int(order[best]))
            free -= rows[best]
            open_items[best] = False
        out.append(taken)
        order, rows, size = order[open_items], rows[open_items], size[open_items]
    return out


def _cut(ids: np.ndarray, learn: np.ndarray, limits: Limits) -> Iterator[tuple[int, int, int]]:
    """Start, length and loss tokens of each piece of one example."""
    sums = np.concatenate([[0], np.cumsum(learn)])
    start = 0
    while start < len(ids):
        end = min(start + limits.tokens, len(ids))
        most = int(np.searchsorted(sums, sums[start] + limits.loss_tokens, side="right")) - 1
        end = min(end, max(most, start + 1))
        yield start, end - start, int(sums[end] - sums[start])
        start = end


@dataclass
class Piece:
    """A run of one example's tokens and the flags of those that bear loss."""

    example: object
    start: int
    ids: np.ndarray
    learn: np.ndarray
    total: int

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(self.learn.sum())

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.example, self.start, self.ids[:n], self.learn[:n], self.total),
                Piece(self.example, self.start + n, self.ids[n:], self.learn[n:], self.total))


def top_up(short: list[list[Piece]], limits: Limits) -> tuple[list[list[Piece]], list[list[Piece]]]:
    """Fill sequences with pieces cut from the emptiest ones; returns the full ones and what is left (one at most)."""
    used = [sum(len(p.ids) for p in s) for s in short]
    short, full = [short[i] for i in np.argsort(used, kind="stable")], []
    while len(short) > 1:
        sequence, given = short.pop(), short[0]
        tokens = limits.tokens - sum(len(p.ids) for p in sequence)
        loss = limits.loss_tokens - sum(int(p.learn.sum()) for p in sequence)
        while tokens and len(sequence) < limits.segments and short:
            piece = given.pop()
            fits = min(tokens, int(np.searchsorted(np.cumsum(piece.learn), loss, side="right")), len(piece.ids))
            part, rest = piece.cut(fits)
            if len(rest.ids):
                given.append(rest)
            if not fits:
                break
            sequence.append(part)
            tokens, loss = tokens - fits, loss - int(part.learn.sum())
            if not given:
                short.pop(0)
                given = short[0] if short else []
        full.append(sequence)
    return full, short


PIECE_COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
                 "loss_tokens long")


def pack(examples: DataFrame, id_col: str, tokenizer_path: str, limits: Limits = Limits(),
         with_ids: bool = False) -> DataFrame:
    """Pieces of all examples with the sequence and the offset where each one stands.

    ``examples`` has the id column and ``turns``, an array of (text, learn) structs; tokens of
    turns with ``learn`` bear loss.  Each example ends with one token 0, which counts as its last
    turn's.  Null texts, null turns and null arrays count as empty, so every row gives at least one
    piece; repeated rows are packed each on their own; other columns are ignored.  With
    ``with_ids`` the pieces carry their token ids.  ``tokenizer_path`` must be readable on all executors.
    """
    kind = dict(examples.dtypes)[id_col]
    schema = f"id {kind}, {PIECE_COLUMNS}" + (", ids array<int>" if with_ids else "")
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        pool: list[Piece] = []
        names: list[str] = []
        id_type = None

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, pool
            full, short = [], []
            for items in fill_sequences(np.array([p.needs() for p in pool], dtype=np.int64), most):
                held = [pool[i] for i in items]
                tokens, segments, loss = np.sum([p.needs() for p in held], axis=0)
                filled = tokens >= WELL_FILLED * limits.tokens or loss >= WELL_FILLED * limits.loss_tokens or segments >= limits.segments
                (full if filled else short).append(held)
            topped, left = top_up(short, limits)
            full += topped + (left if last else [])
            pool = [] if last else [p for held in left for p in held]
            rows = []
            for held in full:
                offset = 0
                for p in held:
                    rows.append((p.example, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.total, sequence, offset,
                                 int(p.learn.sum()), p.ids.astype(np.int32) if with_ids else None))
                    offset += len(p.ids)
                sequence += 1
            columns = list(zip(*rows)) if rows else [[]] * 9
            arrays = [pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:8]]]
            names[:] = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
            if with_ids:
                arrays.append(pa.array(columns[8], pa.list_(pa.int32())))
                names.append("ids")
            return pa.record_batch(arrays, names=names)

        for batch in batches:
            id_type = batch.schema.field("id").type
            idents, turns = batch.column("id"), batch.column("turns")
            for row in range(batch.num_rows):
                said = [t for t in turns[row].as_py() or [] if t is not None] or [{"text": "", "learn": True}]
                parts = [encoding.encode_to_numpy(t["text"] or "", allowed_special="all") for t in said]
                parts.append(np.array([END_OF_TEXT], dtype=np.uint32))
                ids = np.concatenate(parts).astype("<u4")
                flags = [bool(t["learn"]) for t in said]
                learn = np.repeat([*flags, flags[-1]], [len(p) for p in parts])
                pool += [Piece(idents[row].as_py(), start, ids[start:start + length], learn[start:start + length], len(ids))
                         for start, length, _ in _cut(ids, learn, limits)]
                if len(pool) >= POOL_PIECES:
                    yield flush(last=False)
        if pool:
            yield flush(last=True)

    return (examples.select(F.col(id_col).alias("id"), "turns").mapInArrow(run, schema)
            .withColumnRenamed("id", id_col))


def document_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole documents as examples of one turn that bears loss throughout."""
    return docs.select(id_col, F.array(F.struct(F.col(text_col).alias("text"), F.lit(True).alias("learn"))).alias("turns"))


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Conversations as examples; only what the assistant says bears loss."""
    said = F.struct("turn", F.col("text"), (F.col("role") == "assistant").alias("learn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("s")).select(
        "conv_id", F.transform("s", lambda t: F.struct(t["text"].alias("text"),
                                                       F.coalesce(t["learn"], F.lit(False)).alias("learn"))).alias("turns"))


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = END_OF_TEXT) -> DataFrame:
    """Training sequences from pieces that carry ids: sequence_id, ids, used (tokens before padding).

    A sequence is padded to ``length`` unless it already fills a power of two.
    """
    whole = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    ids = F.flatten(F.transform("p", lambda p: p["ids"]))
    used = F.size("ids")
    short = F.when(F.bit_count(used) == 1, F.lit(0)).otherwise(F.lit(length) - used)
    return (whole.select("sequence_id", ids.alias("ids")).withColumn("used", used)
            .withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), short))))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece.

    The tokenizer folder defaults to the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(document_examples(read_table(spark, sf_dir, "documents")), "doc_id", path)
