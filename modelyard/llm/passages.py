"""Passages that repeat across documents, found by content-defined chunking.

A rolling gear hash over the last 16 bytes gives every position a value, and a text is cut
where that value is the largest among its neighbours.  Cuts so depend on nearby text only:
after an insertion the chunks fall back into step, and a shared passage is cut alike in every
text that holds it.  Chunks are compared by digest.  Neighbouring chunks that also stand in
other documents are joined into passages; short ones, such as licence lines, are no finding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.byteblocks import BYTE_CODES, SPACE_BYTES, Block, range_hashes, text_blocks
from modelyard.llm.tables import saved
from modelyard.tables import read_table

# A cut has the largest hash within this many bytes on both sides; chunks are about twice as long.
REACH = 20
GAP = max(REACH, 16)
# Whole repeated chunks must hold this many words.  A passage loses some words at each end to chunks
# that reach beyond it, so passages of over 50 words keep at least about this many.
LEAST_WORDS = 16

_GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)
_SPACE = np.isin(np.arange(256), SPACE_BYTES)


def gear_hashes(h: np.ndarray) -> np.ndarray:
    """Rolling hash of the last 16 bytes at every position, given a code for each byte."""
    for step in (1, 2, 4, 8):
        shifted = h[:-step] << np.uint32(2 * step)
        h = h.copy()
        h[step:] += shifted
    return h


def _largest_around(h: np.ndarray, reach: int) -> np.ndarray:
    """Largest value within ``reach`` positions on both sides."""
    width = 2 * reach + 1
    top = np.concatenate([np.zeros(reach, h.dtype), h, np.zeros(reach, h.dtype)])
    span = 1
    while span * 2 <= width:
        top = np.maximum(top[:-span], top[span:])
        span *= 2
    rest = width - span
    return np.maximum(top[:-rest], top[rest:]) if rest else top


def cut_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end byte of every chunk; each row begins a new one.

    Runs of one repeated byte have no single largest hash and stay in one chunk.
    """
    data, starts = block.data, block.starts
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Gaps between the texts keep each one's hashes and cuts free of its neighbours.
    at = np.arange(len(data)) + np.repeat(np.arange(block.rows) * GAP, np.diff(starts))
    codes = np.zeros(len(data) + block.rows * GAP, dtype=np.uint32)
    codes[at] = _GEAR[data]
    h, apart = gear_hashes(codes)[at], np.zeros_like(codes)
    apart[at] = h
    peak = h == _largest_around(apart, REACH)[at]
    again = np.r_[False, h[1:] == h[:-1]]
    again[starts[:-1][starts[:-1] < len(data)]] = False
    peak &= ~again
    edges = np.union1d(np.flatnonzero(peak) + 1, starts)
    edges = edges[edges <= len(data)]
    return edges[:-1], edges[1:]


def chunks(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per chunk: digest, id, at (first character), chars, words (that begin in it)."""
    kind = dict(df.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                begin, end = cut_block(block)
                if len(begin) == 0:
                    continue
                row = np.searchsorted(block.starts, begin, side="right") - 1
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                blank = _SPACE[block.data]
                opens = ~blank
                opens[1:] &= blank[:-1]
                words = np.concatenate([[0], np.cumsum(opens)])
                yield pa.record_batch(
                    [pa.array(range_hashes(BYTE_CODES[block.data], begin, end).view(np.int64)),
                     batch.column(0).take(pa.array(block.first + row)),
                     pa.array((chars[begin] - chars[block.starts[row]]).astype(np.int32)),
                     pa.array((chars[end] - chars[begin]).astype(np.int32)),
                     pa.array((words[end] - words[begin]).astype(np.int32))],
                    names=["digest", "id", "at", "chars", "words"])

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null") \
        .mapInArrow(run, f"digest long, id {kind}, at int, chars int, words int")


def repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per place of a passage that other ids hold too: id, start, end, words, first_id.

    ``start`` and ``end`` count characters.  ``first_id`` is the smallest id that holds the passage;
    where it is the row's own, the place is the one to keep.  Repeated text whose parts have different
    first ids gives one row per part, and ``least_words`` counts for all of it, so a part may be shorter.
    Repeats within one id alone, null ids, and null or empty texts give no rows.  Rows that share an id
    count as one document.  Other columns are ignored.
    """
    cut = chunks(df, id_col, text_col)
    shared = (cut.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
              .filter("first_id < last_id").drop("last_id"))
    # Read back from a table, both sides of the join are plain shuffles, whose hot digests Spark can split.
    found = cut.join(saved(shared, "shared_chunks"), "digest").drop("digest").distinct()
    order = Window.partitionBy("id").orderBy("at", "chars")
    # A run ends where a chunk does not follow the one before, a passage also where another id is the first.
    apart = F.coalesce(F.col("at") != F.lag(F.col("at") + F.col("chars")).over(order), F.lit(True))
    other = apart | (F.col("first_id") != F.lag("first_id").over(order))
    run_words = F.sum("words").over(Window.partitionBy("id", "run"))
    return (found.withColumn("apart", apart.cast("long")).withColumn("other", other.cast("long"))
            .withColumn("run", F.sum("apart").over(order)).withColumn("passage", F.sum("other").over(order))
            .groupBy("id", "run", "passage", "first_id")
            .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("chars")).alias("end"), F.sum("words").alias("words"))
            .withColumn("run_words", run_words).filter(F.col("run_words") >= least_words)
            .select(F.col("id").alias(id_col), "start", "end", "words", "first_id"))


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from every text but those of the first id that holds them.

    Neighbouring passages are cut as one; what is shorter than ``LEAST_WORDS`` between kept text stays.
    """
    extra = repeated_passages(df, id_col, text_col).filter(F.col("first_id") != F.col(id_col))
    cuts = extra.groupBy(F.col(id_col).alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "words"))).alias("_cuts"))

    @F.pandas_udf("string")
    def keep(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found):
            cuts: list[list[int]] = []
            for span in spans:
                if cuts and span["start"] <= cuts[-1][1]:
                    cuts[-1] = [cuts[-1][0], max(cuts[-1][1], span["end"]), cuts[-1][2] + span["words"]]
                else:
                    cuts.append([span["start"], span["end"], span["words"]])
            at, parts = 0, []
            for start, end, n_words in cuts:
                if n_words >= LEAST_WORDS:
                    parts.append(text[at:start])
                    at = end
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    joined = df.join(cuts, F.col(id_col) == F.col("_cut_id"), "left")
    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(
        keep(F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col("_cuts"), F.array().cast("array<struct<start:int,end:int,words:bigint>>"))))
    return joined.withColumn(text_col, text).select(*[f"`{c}`" for c in df.columns])


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that stands in several documents, at each of its places."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
