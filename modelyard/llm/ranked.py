"""Exact ranked word search: the best documents for each item, without scoring most of them.

A document is a vector of impacts: how much each searched term adds to its score.  An item is a vector over the
same terms, so a score is an inner product, and no score exceeds the product of the two lengths.  Every task sorts its
documents by length into buckets, the longest first.  While an item's ten best documents so far score more than the
item's length times the length of a bucket's first vector, the bucket is skipped, and with it all later ones.

Inside a bucket only an item's heaviest terms are read, which are rare and have short lists.  What the other terms can
add is at most the product of the lengths that are left on both sides.  Documents that could still be among the best
are scored again, exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.byteblocks import BYTE_CODES, range_hashes, text_blocks, word_ranges
from modelyard.llm.tables import batches_of, saved
from modelyard.tables import read_table

# The text of items that one pass over the documents serves, in characters.
ITEM_CHARS = 4_000_000
BUCKET_ROWS = 4096
# An item's heaviest terms that hold this share of its squared length are read in every bucket it visits.
HEAVY_SHARE = 0.9
# Texts that a Python worker holds at a time.
BATCH_TEXTS = 1000

# ASCII letters and digits, and every character beyond ASCII.
_IS_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def term_counts(column: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then the distinct terms of each text: text number, term, occurrences.

    Terms are 64-bit hashes.  With ``terms``, a sorted list of hashes, only those count and are given by their place in it.
    """
    total, rows, found, counts = [np.zeros(0, np.int64)], [], [], []
    for block in text_blocks(column):
        begin, end, first = word_ranges(block, _IS_TERM)
        total.append(np.diff(first))
        term = range_hashes(_LOWER[block.data], begin, end)
        row = np.repeat(np.arange(block.rows), np.diff(first)) + block.first
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
            known = terms[place] == term if len(terms) else np.zeros(len(term), bool)
            row, term = row[known], place[known].astype(np.uint64)
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        start = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)])
        rows.append(row[start])
        found.append(term[start])
        counts.append(np.diff(np.r_[start, len(row)]))
    empty = np.zeros(0, np.int64)
    return (np.concatenate(total), np.concatenate([empty, *rows]), np.concatenate([np.zeros(0, np.uint64), *found]),
            np.concatenate([empty, *counts]))


@dataclass
class Item:
    """A searched item's terms, heaviest first, and each one's occurrences times weight."""

    terms: np.ndarray
    weights: np.ndarray
    heavy: int = 0
    length: float = 0.0
    light_length: float = 0.0

    @classmethod
    def of(cls, terms: np.ndarray, occurrences: np.ndarray, weight: np.ndarray) -> Item:
        # Both vectors carry the root of a term's weight, so that common terms make neither of them long.
        size = occurrences * np.sqrt(weight[terms])
        order = np.argsort(-size, kind="stable")
        squares = np.cumsum(size[order] ** 2)
        total = squares[-1] if len(squares) else 0.0
        heavy = min(int(np.searchsorted(squares, HEAVY_SHARE * total)) + 1, len(order))
        light = total - squares[heavy - 1] if heavy else 0.0
        return cls(terms[order], (occurrences * weight[terms])[order], heavy, math.sqrt(total), math.sqrt(max(light, 0.0)))


@dataclass
class Bucket:
    """Documents of similar length; postings by term and by document."""

    ids: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    by_term: np.ndarray = field(init=False)
    sorted_terms: np.ndarray = field(init=False)
    rows: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.by_term]
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def possible(self, item: Item, root: np.ndarray, least: float) -> np.ndarray:
        """Documents whose score may reach ``least``, by the item's heavy terms and what is left of both lengths."""
        score, square = np.zeros(len(self.ids)), self.lengths ** 2
        heavy = item.terms[:item.heavy]
        begin, end = np.searchsorted(self.sorted_terms, heavy), np.searchsorted(self.sorted_terms, heavy, side="right")
        for term, weight, a, b in zip(heavy, item.weights, begin, end):
            at = self.by_term[a:b]
            score[self.rows[at]] += weight * self.impacts[at]
            square[self.rows[at]] -= (root[term] * self.impacts[at]) ** 2
        bound = score + item.light_length * np.sqrt(np.maximum(square, 0.0) + 1e-9 * self.lengths ** 2)
        return np.flatnonzero(bound * (1 + 1e-9) + 1 >= least)

    def exact(self, rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Scores in whole numbers; every document here has at least one term."""
        size = self.first[rows + 1] - self.first[rows]
        start = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(start, size) + np.repeat(self.first[rows], size)
        return np.add.reduceat(coefficients[self.terms[at]] * self.impacts[at], start) if len(rows) else np.zeros(0, np.int64)


class Best:
    """An item's k best documents so far in one task."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids, ids[scores > 0]], np.r_[self.scores, scores[scores > 0]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


@dataclass(frozen=True)
class Corpus:
    """Documents with any term, all their terms, and each searched term's weight."""

    documents: int
    words: int
    weight: np.ndarray

    @classmethod
    def of(cls, documents: int, words: int, holding: np.ndarray) -> Corpus:
        """``holding`` tells how many documents hold each term."""
        return cls(documents, words, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding],
                                              dtype=np.int64))

    def impacts(self, occurrences: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What a term that occurs so often in a text of so many words adds for each unit of its weight."""
        exact = words.astype(object) if 75 * int(words.max(initial=0)) * self.documents >= 2 ** 63 else words
        damping = 25 + (75 * exact * self.documents // max(self.words, 1)).astype(np.int64)
        return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * damping)


def _document_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document with any term: id, words, and the searched terms it holds with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, row, term, count = term_counts(batch.column(1), terms)
            keep = np.flatnonzero(words)
            first = pa.array(np.searchsorted(row, np.r_[keep, len(words)]).astype(np.int32))
            yield pa.record_batch([batch.column(0).take(pa.array(keep)), pa.array(words[keep]),
                                   pa.ListArray.from_arrays(first, pa.array(term.astype(np.int32))),
                                   pa.ListArray.from_arrays(first, pa.array(count.astype(np.int32)))],
                                  names=["id", "words", "terms", "occurrences"])

    return docs.mapInArrow(run, "id long, words long, terms array<int>, occurrences array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each list (one more closes the last) and all entries."""
    first = column.offsets.to_numpy().astype(np.int64)
    return first - first[0], column.flatten().to_numpy().astype(np.int64)


def _search(found: DataFrame, corpus: Corpus, items: list[Item], k: int) -> DataFrame:
    """Each task's k best documents for each item: item (its place), doc_id, score."""
    root = np.sqrt(corpus.weight)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, terms = _flat(batch.column(2))
            impact = corpus.impacts(_flat(batch.column(3))[1], np.repeat(batch.column(1).to_numpy(), np.diff(first)))
            squares = np.r_[0.0, np.cumsum((root[terms] * impact) ** 2)]
            yield pa.record_batch([batch.column(0), pa.array(np.sqrt(squares[first[1:]] - squares[first[:-1]])), batch.column(2),
                                   pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(impact))],
                                  names=["id", "length", "terms", "impacts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, coefficients = [Best(k) for _ in items], np.zeros(len(root), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(at, BUCKET_ROWS)
                lengths = part.column(1).to_numpy()
                waiting = [i for i, item in enumerate(items) if item.length * lengths[0] * (1 + 1e-6) + 1 >= best[i].least]
                if not waiting:
                    continue
                bucket = Bucket(part.column(0).to_numpy(), lengths, *_flat(part.column(2)), _flat(part.column(3))[1])
                for i in waiting:
                    rows = bucket.possible(items[i], root, best[i].least)
                    coefficients[items[i].terms] = items[i].weights
                    best[i].add(bucket.ids[rows], bucket.exact(rows, coefficients))
                    coefficients[items[i].terms] = 0
        for i, b in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(b.ids), i)), pa.array(b.ids), pa.array(b.scores)], names=["item", "doc_id", "score"])

    vectors = found.filter(F.size("terms") > 0).mapInArrow(measure, "id long, length double, terms array<int>, impacts array<long>")
    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(search, "item long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    A document scores for every term that it shares with the item: more for rare terms, for frequent use and for
    short texts.  Only scores above 0 count; equal ones go to the smaller id.  Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case.

    Null texts and those without terms match nothing.  Documents without an id count towards the statistics but are never
    returned.  Repeated documents each count as one; an item that is repeated with the same text is one item, and one
    with another text an item of its own.  Empty tables give an empty result; other columns are ignored.

    Each ``ITEM_CHARS`` characters of items take one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = saved(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
                  .filter("text is not null").distinct(), "items")
    passes = max(-(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS), 1)
    results = []
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        _, row, term, count = term_counts(part.column("text"))
        terms = np.unique(term)
        with batches_of(spark, BATCH_TEXTS):
            found = saved(_document_terms(texts, terms), "document_terms")
        total = found.agg(F.count("*"), F.sum("words")).first()
        holding = np.zeros(len(terms), np.int64)
        for t, n in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            holding[t] = n
        corpus = Corpus.of(total[0], total[1] or 0, holding)
        first = np.searchsorted(row, np.arange(part.num_rows + 1))
        place = np.searchsorted(terms, term)
        searched = [Item.of(place[a:b], count[a:b], corpus.weight) for a, b in zip(first[:-1], first[1:])]
        best = saved(_search(found.filter("id is not null"), corpus, searched, k), "best_documents")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        ids = spark.createDataFrame(list(enumerate(part.column("item_id").to_pylist())),
                                    f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                       .join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for r in results[1:]:
        out = out.union(r)
    return out


def best_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return top_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
