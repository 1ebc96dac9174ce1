"""Exact top-k inner-product search over an impact-ordered index, scored level by level.

Components become integers.  The vectors are packed into blocks, and each block sorts
its postings (vector, dimension, value) into segments by the size of the value's impact.
Segments are added to the running scores from the largest impact down.  After each
segment, what a vector may still gain or lose is at most the length of its unread part
times the length of the query's.  Vectors that this bound rules out are proven not to be
among the k best; the rest are scored again exactly.  No result is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.tables import saved
from modelyard.tables import read_table

SCALE = 1024
BLOCK_ROWS = 2048
# A component's impact level is its number of binary digits; small levels are read together.
LOWEST_LEVEL = 6
# Blocks of vectors are dealt over this many keys per block of queries.
SPREAD = 32

_BLOCK_SCHEMA = "first long, n int, width int, ids binary, values binary"


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """Columns id and v, an array of floor(scale * x) as long.

    Rows without an id, without a vector, or with a null or non-finite component take no part.
    """
    x = F.col(f"`{vector_col}`")
    bad = F.exists(x, lambda e: e.isNull() | F.isnan(e.cast("double")) | (F.abs(e.cast("double")) == float("inf")))
    return (df.filter(F.col(f"`{id_col}`").isNotNull() & x.isNotNull() & ~bad)
            .select(F.col(f"`{id_col}`").cast("long").alias("id"),
                    F.transform(x, lambda e: F.floor(e.cast("double") * scale).cast("long")).alias("v")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column as one matrix; short vectors are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max()) if len(lengths) else 0
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            ids, x = part.column(0).to_numpy().astype(np.int64), _matrix(part.column(1))
            yield pa.record_batch([pa.array([int(ids[0])], pa.int64()), pa.array([len(ids)], pa.int32()),
                                   pa.array([x.shape[1]], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                   pa.array([x.tobytes()], pa.binary())],
                                  names=["first", "n", "width", "ids", "values"])


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best: highest score first, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return order[place < k]


def segments(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Postings by falling impact: (values of this level, length of each vector's unread part)."""
    size = np.abs(x)
    level = np.zeros(x.shape, dtype=np.int64)
    level[size > 0] = np.frexp(size[size > 0].astype(np.float64))[1]
    level = np.maximum(level, LOWEST_LEVEL)
    rest = (x.astype(np.float64) ** 2).sum(axis=1)
    for step in np.unique(level)[::-1]:
        part = np.where(level == step, x, 0).astype(np.float64)
        rest = np.maximum(rest - (part ** 2).sum(axis=1), 0.0)
        if step == level.min():
            rest[:] = 0.0
        yield part, np.sqrt(rest)


def search_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for each query, without the query's own id.

    Returns query positions, vector ids and exact scores.
    """
    width = max(q.shape[1], x.shape[1])
    q = np.pad(q, ((0, 0), (0, width - q.shape[1])))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    qf = q.astype(np.float64)
    q_len = np.sqrt((qf ** 2).sum(axis=1))
    score = np.zeros((len(q), len(x)))
    own = q_ids[:, None] == ids[None, :]
    score[own] = -np.inf
    possible = ~own
    for part, rest in segments(x):
        score += qf @ part.T
        slack = q_len[:, None] * rest[None, :] * (1 + 1e-9) + 1e-9 * np.abs(np.where(own, 0.0, score)) + 1e-6
        if len(ids) > k:
            sure = np.partition(score - slack, len(ids) - k, axis=1)[:, len(ids) - k]
            possible = ~own & (score + slack >= sure[:, None])
        if possible.sum() <= 4 * k * len(q):
            break
    at_q, at_x = np.nonzero(possible)
    exact = np.empty(len(at_q), dtype=np.int64)
    for i in range(0, len(at_q), 1 << 16):
        s = slice(i, i + (1 << 16))
        exact[s] = np.einsum("ij,ij->i", q[at_q[s]], x[at_x[s]])
    keep = _best(at_q, ids[at_x], exact, k)
    return at_q[keep], ids[at_x[keep]], exact[keep]


def top_k(df: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 10,
          query_block: int = 1024) -> DataFrame:
    """The ``k`` rows of ``df`` with the highest inner product for each row of ``queries``.

    Result: query_id, rank (from 1), vec_id, score; ties go to the smaller id.  A query
    never finds its own id.  Other columns of the inputs are ignored; an empty input
    gives an empty result; repeated rows each count as a row, and repeated queries each get their own list.  Blocks of vectors meet
    blocks of queries by an ordinary join on their block keys, so neither side has to
    fit into one task.
    """
    rows = integer_vectors(df, id_col, vector_col)
    asked = saved(integer_vectors(queries, id_col, vector_col).withColumn("row", F.monotonically_increasing_id()), "queries")
    n_blocks = max(1, -(-asked.count() // query_block))
    left = rows.mapInArrow(_pack, _BLOCK_SCHEMA).withColumn("salt", F.pmod(F.xxhash64("first", "n"), F.lit(SPREAD))) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    right = (asked.groupBy(F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int").alias("block"))
             .agg(F.collect_list("id").alias("q_ids"), F.collect_list("row").alias("q_rows"), F.collect_list("v").alias("q_vectors"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_py(), dtype=np.int64)
                x = np.frombuffer(row["values"].as_py(), dtype=np.int64).reshape(row["n"].as_py(), row["width"].as_py())
                q_ids, q_rows = (row[name].values.to_numpy().astype(np.int64) for name in ("q_ids", "q_rows"))
                at, found, score = search_block(q_ids, _matrix(row["q_vectors"].values), ids, x, k)
                yield pa.record_batch([pa.array(q_rows[at]), pa.array(q_ids[at]), pa.array(found), pa.array(score)],
                                      names=["row", "query_id", "vec_id", "score"])

    found = left.join(right, ["block", "salt"]).select("n", "width", "ids", "values", "q_ids", "q_rows", "q_vectors") \
        .mapInArrow(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten closest embeddings of every hundredth vector: query_id, rank, vec_id, score."""
    rows = read_table(spark, sf_dir, "embeddings")
    return top_k(rows, rows.filter("vec_id % 100 = 0"), "vec_id", "embedding", k=10)
