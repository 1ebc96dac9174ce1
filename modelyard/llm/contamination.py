"""Benchmark items that stand in the corpus, word for word or paraphrased.

Passages are windows of words with TF-IDF weights, compared with the items in a latent space.
The space comes from a randomised singular value decomposition of the items and all passages of the
corpus, computed over the cluster.  Every window of every text is searched: windows
whose weight lies mostly on words that no item has cannot reach the cosine threshold and are
skipped, the others are compared with all items of about their length.  Candidates must then share
a long common subsequence of words with the item, and with its answer: the sentence that ends it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byteblocks import BYTE_CODES, Block, range_hashes, text_blocks, word_ranges
from modelyard.llm.tables import temporary
from modelyard.tables import read_table

# Items with fewer words can't be told from chance and are never reported.
LEAST_WORDS = 8
RANK = 64
LEAST_COSINE = 0.75
LEAST_COMMON = 0.7
LEAST_ANSWER = 0.5
STRIDE = 3
# Windows whose latent vectors are held at a time.
PART_WINDOWS = 4096
# Passages that are multiplied at a time.
PART_PASSAGES = 1000
# Texts are searched in larger blocks than they are read in elsewhere: each block costs one pass per window length.
SEARCH_BYTES = 1 << 20
# Items are searched in blocks of this many, so what is broadcast does not grow with the benchmark.
ITEM_BLOCK = 5000
CELLS = 1 << 16

_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_SENTENCE = re.compile(r"[^.?!\n]*\w[^.?!\n]*[.?!\n]*\s*$")


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in lower case (A-Z), and where each row's words begin."""
    begin, end, rows = word_ranges(block, _IS_WORD)
    return range_hashes(_LOWER[block.data], begin, end), rows


def _hashes_of(text: str) -> np.ndarray:
    blocks = list(text_blocks(pa.array([text])))
    return word_hashes(blocks[0])[0]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, 64 or more steps at a time in one integer."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


@dataclass
class Index:
    """Items of one block with the word table and latent vectors to search them by."""

    items: list[Item]
    vocabulary: np.ndarray
    weights: np.ndarray
    cell_weights: np.ndarray
    basis: np.ndarray
    latent: np.ndarray


def read_items(rows: list) -> list[Item]:
    """Items with at least ``LEAST_WORDS`` words; the others and null texts are left out."""
    items = []
    for item_id, text in rows:
        words = _hashes_of(text or "")
        if len(words) >= LEAST_WORDS and item_id is not None:
            last = _SENTENCE.search(text)
            items.append(Item(item_id, words, _hashes_of(last[0]) if last else words[-1:]))
    return items


def cell_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each hash cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(_cells(word_hashes(block)[0]), minlength=CELLS)
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(total[cell])], names=["cell", "n"])

    out = np.zeros(CELLS)
    for r in texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, or its length for other words."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def corpus_passages(texts: DataFrame, vocabulary: np.ndarray, length: int) -> DataFrame:
    """Every text cut into passages of ``length`` words, as places in the vocabulary; words outside it are left out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes, rows = word_hashes(block)
                at = _positions(vocabulary, hashes)
                starts = np.concatenate([np.arange(a, b, length) for a, b in zip(rows[:-1], rows[1:])] or [[]]).astype(np.int64)
                known = np.concatenate([[0], np.cumsum(at < len(vocabulary))])
                first = np.append(known[starts], known[-1]).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(first), pa.array(at[at < len(vocabulary)].astype(np.int32)))
                yield pa.record_batch([words], names=["words"])

    return texts.mapInArrow(cut, "words array<int>").filter(F.size("words") > 0)


def latent_basis(passages: DataFrame, items: np.ndarray, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of passages and items.

    Randomised: the matrix is applied to random directions, twice, one partial product per task.
    """
    n = len(weights)
    rank = min(rank, n)
    random = np.random.default_rng(7)

    def through(matrix: np.ndarray) -> np.ndarray:
        weighted = (matrix * weights[:, None]).astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((n, rank), dtype=np.float64)
            for batch in batches:
                for part in range(0, batch.num_rows, PART_PASSAGES):
                    lists = batch.column(0).slice(part, PART_PASSAGES)
                    words, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
                    first = np.cumsum(sizes) - sizes
                    rows = np.add.reduceat(weighted[words], first, axis=0)
                    rows /= np.maximum(1.0, np.add.reduceat(weights[words] ** 2, first))[:, None]
                    order = np.argsort(words, kind="stable")
                    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
                    out[words[order[starts]]] += np.add.reduceat(rows[np.repeat(np.arange(len(sizes)), sizes)[order]], starts, axis=0)
            used = np.flatnonzero(np.abs(out).sum(axis=1))
            yield pa.record_batch([pa.array(used.astype(np.int32)), *[pa.array(out[used, i]) for i in range(rank)]],
                                  names=["word", *[f"y{i}" for i in range(rank)]])

        schema = "word int, " + ", ".join(f"y{i} double" for i in range(rank))
        sums = passages.mapInArrow(multiply, schema).groupBy("word").agg(*[F.sum(f"y{i}") for i in range(rank)])
        out = items.T @ (items @ matrix)
        for row in sums.toPandas().to_numpy():
            out[int(row[0])] += row[1:] * weights[int(row[0])]
        return out

    basis = np.linalg.qr(through(random.standard_normal((n, rank))))[0]
    return np.linalg.qr(through(basis))[0]


def build_index(texts: DataFrame, items: list[Item], counts: np.ndarray) -> Index:
    """Word weights and latent space for a block of items; ``texts`` is the whole corpus."""
    cell_weights = np.log((counts.sum() + CELLS) / (counts + 1.0))
    vocabulary = np.unique(np.concatenate([i.words for i in items]))
    weights = cell_weights[_cells(vocabulary)]
    matrix = np.zeros((len(items), len(vocabulary)))
    for i, item in enumerate(items):
        np.add.at(matrix[i], _positions(vocabulary, item.words), 1.0)
    matrix *= weights
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    length = int(np.median([len(i.words) for i in items]))
    with temporary(corpus_passages(texts, vocabulary, length), "corpus_passages") as passages:
        basis = latent_basis(passages, matrix, weights, RANK)
    latent = matrix @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    # The last row stands for words that no item has.
    table = np.vstack([basis * weights[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
    return Index(items, vocabulary, np.append(weights, 0.0), cell_weights, table, latent.astype(np.float32))


def _window_classes(items: list[Item]) -> dict[int, np.ndarray]:
    """Window lengths, each with the items of about that length (a tenth to an eighth apart)."""
    sizes = np.array([len(i.words) for i in items])
    step = np.round(np.log(sizes) / np.log(1.2)).astype(int)
    return {int(np.round(np.mean(sizes[step == s]))): np.flatnonzero(step == s) for s in np.unique(step)}


def search_block(index: Index, classes: dict[int, np.ndarray], block: Block) -> dict[tuple[int, int], tuple[float, float]]:
    """Leaks in a block: (row, item) -> (share of the item's words in order, cosine)."""
    hashes, rows = word_hashes(block)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    if len(hashes) == 0:
        return found
    at = _positions(index.vocabulary, hashes)
    inside = np.concatenate([[0.0], np.cumsum(index.weights[at] ** 2)])
    whole = np.concatenate([[0.0], np.cumsum(index.cell_weights[_cells(hashes)] ** 2)])
    row_of = np.repeat(np.arange(block.rows), np.diff(rows))
    # Windows are counted from the start of their text, so results don't depend on the texts around it.
    every = np.flatnonzero((np.arange(len(hashes)) - rows[row_of]) % STRIDE == 0)
    tried: set[tuple[int, int, int]] = set()
    for length, members in classes.items():
        starts = every
        ends = np.minimum(starts + length, rows[row_of[starts] + 1])
        # The cosine is at most the root of the weight's share on words of the items.
        able = inside[ends] - inside[starts] >= LEAST_COSINE ** 2 * (whole[ends] - whole[starts])
        starts, ends = starts[able], ends[able]
        for part in range(0, len(starts), PART_WINDOWS):
            first, last = starts[part:part + PART_WINDOWS], ends[part:part + PART_WINDOWS]
            vectors = np.zeros((len(first), index.basis.shape[1]), dtype=np.float32)
            for i in range(length):
                place = first + i
                vectors += index.basis[np.where(place < last, at[np.minimum(place, len(at) - 1)], len(index.vocabulary))]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
            cosine = vectors @ index.latent[members].T
            for w, m in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                item, row = int(members[m]), int(row_of[first[w]])
                near = (row, item, int(first[w] - rows[row]) // max(1, length // 2))
                if (row, item) in found or near in tried:
                    continue
                tried.add(near)
                wanted = index.items[item]
                passage = hashes[max(rows[row], first[w] - length):min(rows[row + 1], last[w] + length)]
                share = common_subsequence(wanted.words, passage) / len(wanted.words)
                if share >= LEAST_COMMON and common_subsequence(wanted.answer, passage) >= LEAST_ANSWER * len(wanted.answer):
                    found[row, item] = (share, float(cosine[w, m]))
    return found


def leak_column(index: Index, text: Column) -> Column:
    """Array of (item_id, common, cosine) for the items that each text holds; empty for clean or null texts."""
    kind = pa.struct([("item_id", pa.int64()), ("common", pa.float64()), ("cosine", pa.float64())])

    @F.arrow_udf("array<struct<item_id:long,common:double,cosine:double>>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classes = _window_classes(index.items)
        for column in columns:
            out: list[list[dict]] = [[] for _ in range(len(column))]
            for block in text_blocks(column, SEARCH_BYTES):
                for (row, item), (share, cosine) in sorted(search_block(index, classes, block).items()):
                    out[block.first + row].append({"item_id": index.items[item].item_id, "common": share, "cosine": cosine})
            yield pa.array(out, pa.list_(kind))

    return search(text)


def indexes(df: DataFrame, benchmark: DataFrame, text_col: str = "text") -> list[Index]:
    """One index per block of benchmark items (columns item_id and text)."""
    texts = df.select(F.col(text_col).alias("text"))
    counts, out, block = None, [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEM_BLOCK:
            out.append(block)
            block = []
    found = []
    for rows in [*out, block]:
        if items := read_items(rows):
            counts = cell_counts(texts) if counts is None else counts
            found.append(build_index(texts, items, counts))
    return found


def leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df`` and benchmark item found in it: id, item_id, common, cosine.

    ``common`` is the share of the item's words that the text has in the same order.  Null and empty
    texts and items give no rows, nor do items under ``LEAST_WORDS`` words.  Repeated rows each report their own.
    """
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    found = F.array().cast("array<struct<item_id:long,common:double,cosine:double>>")
    columns = [leak_column(index, F.col("text")) for index in indexes(df, benchmark, text_col)]
    rows = rows.select(id_col, F.concat(found, *columns).alias("leaks"))
    return rows.select(id_col, F.explode("leaks").alias("leak")).select(id_col, "leak.*")


def without_leaks(df: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without the rows whose text holds a benchmark item."""
    clean = F.lit(True)
    for index in indexes(df, benchmark, text_col):
        clean = clean & (F.size(leak_column(index, F.col(text_col))) == 0)
    return df.filter(clean)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in the documents."""
    return leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
