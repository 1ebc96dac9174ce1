"""Hard negatives for contrastive training: near rows of other labels, scored with packed products.

An anchor's hard negatives for one of its positives are the rows of another label that score high,
yet clearly below that positive, so that a mislabelled near copy is not taught as a negative.

Scores are inner products of whole numbers.  Several candidates share one product: a number that
makes all components non-negative is added to them, and the results are written side by side into the
fields of one wide integer.  Multiplying that integer by an anchor's component multiplies every
candidate at once, and each field is wide enough for its whole sum.  Taking the fields apart again gives
every exact score.  The wide integers are kept in doubles while they stay below 2**53, where doubles
hold whole numbers exactly and numpy's matrix product is fastest; larger ones use Python's integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.tables import batches_of, saved

SCALE = 256
# Whole numbers up to this many bits are exact in a double.
DOUBLE_BITS = 53
# Candidates that share a product where Python's unbounded integers hold them.
LONG_FIELDS = 8
# Vectors in a block, and anchors in a block.
BLOCK_ROWS = 2048
ANCHOR_ROWS = 512
# So many blocks of vectors share one copy of the anchors, if there are enough of them to keep all cores busy.
SHARED_BLOCKS = 16
# Pairs of blocks that Spark hands to Python at a time.
BATCH_PAIRS = 16

_NONE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Fields:
    """How candidates are packed: added to each component, bits per candidate, candidates per integer."""

    shift: int
    bits: int
    count: int

    @classmethod
    def fitting(cls, width: int, largest: int) -> Fields:
        """Fields for vectors of ``width`` components, none of a larger size than ``largest``."""
        bits = max((max(width, 1) * (2 * largest) ** 2).bit_length(), 1)
        return cls(largest, bits, DOUBLE_BITS // bits or LONG_FIELDS)

    @property
    def kind(self) -> type:
        return np.float64 if self.bits * self.count <= DOUBLE_BITS else object


def packed(x: np.ndarray, fields: Fields) -> np.ndarray:
    """Rows of ``x``, ``fields.count`` at a time, as one row of wide integers."""
    groups = -(-len(x) // fields.count)
    full = np.zeros((groups * fields.count, x.shape[1]), dtype=fields.kind)
    full[:len(x)] = x.astype(fields.kind) + fields.shift
    return sum(full[i::fields.count] * 2 ** (i * fields.bits) for i in range(fields.count))


def products(anchors: np.ndarray, x: np.ndarray, fields: Fields) -> np.ndarray:
    """Exact inner products of ``anchors`` with the rows of ``x``, several rows to a multiplication."""
    number = np.int64 if fields.kind is np.float64 else object
    anchors, x = anchors.astype(number), x.astype(number)
    wide = packed(x, fields)
    joint = (anchors.astype(fields.kind) + fields.shift) @ wide.T
    joint = joint.astype(number)
    out = np.empty((len(anchors), wide.shape[0] * fields.count), dtype=number)
    for i in range(fields.count):
        out[:, i::fields.count] = (joint >> (i * fields.bits)) & ((1 << fields.bits) - 1)
    # (a + s)(x + s) = ax + s(a + x) + s * s, summed over the components.
    extra = fields.shift * (anchors.sum(axis=1)[:, None] + x.sum(axis=1)[None, :] + x.shape[1] * fields.shift)
    return (out[:, :len(x)] - extra).astype(np.int64)


def _highest(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest scores, ties to smaller ids; ``_NONE`` marks what doesn't count."""
    if score.shape[1] > k:
        least = np.partition(score, score.shape[1] - k, axis=1)[:, score.shape[1] - k]
        row, col = np.nonzero((score >= least[:, None]) & (score > _NONE))
    else:
        row, col = np.nonzero(score > _NONE)
    order = np.lexsort((ids[col], -score[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A column as rows of ``width`` numbers; short lists are filled up with zeros."""
    if not pa.types.is_list(column.type):
        return column.to_numpy().astype(kind)[:, None]
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, size: int, widths: dict[str, int], kind: type) -> DataFrame:
    """Rows in blocks: n, and each column's numbers as binary; v in ``kind``, the others as long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                cells = [_matrix(part.column(c), w, kind if c == "v" else np.int64).tobytes() for c, w in widths.items()]
                yield pa.record_batch([pa.array([part.num_rows]), *(pa.array([c], pa.binary()) for c in cells)],
                                      names=["n", *widths])

    return rows.select(*widths).mapInArrow(run, "n long, " + ", ".join(f"{c} binary" for c in widths))


def _whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Usable rows as row (a number of its own), id, label and v, an array of floor(scale * component)."""
    x = F.col(f"`{vector_col}`")
    bad = F.exists(x, lambda e: e.isNull() | F.isnan(e.cast("double")) | (F.abs(e.cast("double")) == float("inf")))
    usable = F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & x.isNotNull() & ~bad
    return df.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(x, lambda e: F.floor(e.cast("double") * scale).cast("long")).alias("v"))


@dataclass(frozen=True)
class Search:
    """Scores every anchor against every row, block by block."""

    vectors: DataFrame
    groups: int
    fields: Fields
    kind: type

    def run(self, anchors: DataFrame, widths: dict[str, int], pick: Callable, columns: str) -> DataFrame:
        """What ``pick(anchor cells, ids, labels, scores)`` finds in each pair of blocks, as a saved table.

        Blocks of vectors are dealt over groups, and the far fewer anchors are copied to each group.  ``pick``
        returns arrays in the order of ``columns``.  An anchor's own id never scores.
        """
        asked = saved(_blocks(anchors, ANCHOR_ROWS, widths, self.kind), "anchor_blocks")
        left = self.vectors.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(self.groups)))
        right = asked.select(*[F.col(c).alias(f"a_{c}") for c in asked.columns],
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.groups - 1).cast("long"))).alias("share"))
        names = [c.split()[0] for c in columns.split(", ")]
        fields, kind = self.fields, self.kind

        def numbers(cell: pa.Scalar, n: int, name: str) -> np.ndarray:
            return np.frombuffer(cell.as_py(), dtype=kind if name == "v" else np.int64).reshape(n, -1)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    cell = {name: batch.column(name)[i] for name in batch.schema.names}
                    n, m = cell["n"].as_py(), cell["a_n"].as_py()
                    x, ids, labels = (numbers(cell[c], n, c) for c in ("v", "id", "label"))
                    a = {c: numbers(cell[f"a_{c}"], m, c) for c in widths}
                    score = products(a["v"], x, fields)
                    score[a["id"] == ids[:, 0]] = _NONE
                    yield pa.record_batch([pa.array(c) for c in pick(a, ids[:, 0], labels[:, 0], score)], names=names)

        with batches_of(self.vectors.sparkSession, BATCH_PAIRS):
            return saved(left.join(right, "share").drop("share").mapInArrow(search, columns), "found")


def _ranked(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), F.asc(f"{what}_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchors: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5,
                   negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``anchors`` is a condition on ``df`` that picks the anchors; all rows are candidates.  A negative's score
    must lie between ``least_percent`` and ``most_percent`` of the positive's.  Result: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score; equal scores go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component take no part; short vectors
    are filled up with zeros.  No row is its own positive, nor is another row with its id.  Where ids repeat, every
    row counts by itself, as anchor, positive and negative.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = _whole_vectors(df, id_col, vector_col, label_col, scale)
    asked = saved(_whole_vectors(df.filter(anchors), id_col, vector_col, label_col, scale), "anchors")
    width, largest, n = rows.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs))), F.count("*")).first()
    width, largest = width or 0, largest or 1
    kind = next(k for k in (np.int16, np.int32, np.int64) if largest < np.iinfo(k).max)
    vectors = saved(_blocks(rows, BLOCK_ROWS, {"id": 1, "label": 1, "v": width}, kind), "vector_blocks")
    blocks = -(-n // BLOCK_ROWS)
    busy = min(blocks, 2 * df.sparkSession.sparkContext.defaultParallelism)
    search = Search(vectors, max(blocks // SHARED_BLOCKS, busy, 1), Fields.fitting(width, largest), kind)

    def same_label(a: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> tuple:
        at, found = _highest(np.where(a["label"] == labels, score, _NONE), ids, positives)
        return a["row"][at, 0], ids[found], score[at, found]

    def other_labels(a: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> tuple:
        score = np.where(a["label"] == labels, _NONE, score)
        parts = []
        for place in range(positives):
            there = a["places"][:, 0] > place
            goal = a["goals"][:, place:place + 1].astype(object)  # no overflow in the percentages
            low, high = (-(-least_percent * goal // 100)).astype(np.int64), (most_percent * goal // 100).astype(np.int64)
            at, found = _highest(np.where(there[:, None] & (score >= low) & (score <= high), score, _NONE), ids, negatives)
            parts.append((a["row"][at, 0], np.full(len(at), place), a["id"][at, 0], a["near"][at, place], ids[found],
                          a["goals"][at, place], score[at, found]))
        return tuple(np.concatenate(c) for c in zip(*parts))

    own = {"row": 1, "id": 1, "label": 1, "v": width}
    near = _ranked(search.run(asked, own, same_label, "row long, positive_id long, positive_score long"), ["row"], "positive", positives)
    near = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    goals = asked.join(near, "row").select("*", F.size("p").alias("places"), F.col("p.positive_id").alias("near"),
                                           F.col("p.positive_score").alias("goals"))
    found = search.run(goals, own | {"places": 1, "near": positives, "goals": positives}, other_labels,
                       "row long, place long, anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["row", "place"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
