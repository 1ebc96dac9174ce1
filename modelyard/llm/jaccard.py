"""Exact Jaccard join of documents on their sets of word shingles.

Two sets that are alike enough can differ in only a few members.  So if members are put in one
global order, rare ones first, the first few members of both sets (their prefixes) must have some in
common.

The work narrows in steps, each exact:

1. Documents with equal sets become one class.
2. A shingle that only one class has is dead: it can't be shared.  A class with more dead shingles than
   the threshold lets two sets differ by has no links.  A first look at the shingles whose hash is below a
   bound rules out most classes, so that their sets never have to travel.
3. Of the remaining classes all shingles are counted.  That rules out more classes and puts the others'
   shingles in order.  Text that many documents have in common then stands behind what is their own, so it
   doesn't make candidates of them.
4. Prefixes of the remaining classes give candidates.  First each class is verified against its closest
   neighbour in the shingles' lists, then against the plainest one of each list.  Classes that these
   links already connect need no further check against each other, so large groups of copies don't
   produce all their pairs; all other candidates are verified.  Pairs that already differ too much in
   short forms of their shingles drop out; only for the others are whole sets compared.
5. Links become connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.byteblocks import BYTE_CODES, SPACE_BYTES, mix, range_hashes, text_blocks, word_ranges
from modelyard.llm.components import components
from modelyard.llm.tables import batches_of, pick_ids, saved, temporary
from modelyard.tables import read_table

WORDS = 3
PERCENT = 90
# The share of shingles in the first look, as a multiple of the share by which similar sets may differ.
COUNTED = 1.6
# Texts that a Python worker holds at a time.
BATCH_TEXTS = 1000

# The first count drops so many bits of each shingle's hash: shingles that then coincide only count as shared.
SHORTER = np.uint64(16)

_IS_WORD = ~np.isin(np.arange(256), SPACE_BYTES)
_LOWER = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def _odd(i: int) -> np.uint64:
    """Odd factor of the i-th word; without simple sums among them, so repeated words can't cancel out."""
    return mix(np.array([i + 1], dtype=np.uint64))[0] | np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are split at ASCII white space, with A-Z in lower case.  A text with fewer words than a
    shingle has them all as one shingle; one without words has none.
    """
    for block in text_blocks(column):
        begin, end, rows = word_ranges(block, _IS_WORD)
        hashes = range_hashes(_LOWER[block.data], begin, end)
        n = len(hashes) - words + 1
        joint = np.zeros(max(n, 0), dtype=np.uint64)
        for i in range(words):
            joint += hashes[i:i + len(joint)] * _odd(i)
        joint = mix(joint)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= words:
                yield np.unique(joint[a:b - words + 1])
            elif b > a:
                parts = sum(int(h) * int(_odd(i)) for i, h in enumerate(hashes[a:b])) + int(b - a)
                yield mix(np.array([parts % 2 ** 64], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _bound(percent: int) -> np.uint64:
    """Shingles with a hash below this one are in the first look."""
    return np.uint64(min(int(COUNTED * (100 - percent) / 100 * 2.0 ** 64), 2 ** 64 - 2 ** 12))


def _summaries(df: DataFrame, words: int) -> DataFrame:
    """Per row: id, n (set size) and two digests of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two = [], [], []
            for s in shingle_sets(batch.column(1), words):
                n.append(len(s))
                one.append(s.sum(dtype=np.uint64))
                two.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()),
                 pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64))],
                names=["id", "n", "one", "two"])

    return df.mapInArrow(run, "id long, n long, one long, two long")


def _first_shingles(texts: DataFrame, words: int, first: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One row per shingle that ``first`` takes of a sorted set: one (the set's digest), s."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                sets = [s for s in shingle_sets(batch.column(1).slice(at, 128), words) if len(s)]
                one = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                few = [first(s) for s in sets]
                yield pa.record_batch([pa.array(np.repeat(one, [len(f) for f in few]).view(np.int64)),
                                       pa.array(np.concatenate([*few, np.zeros(0, np.uint64)]).view(np.int64))], names=["one", "s"])

    return texts.mapInArrow(run, "one long, s long")


def _dead_counts(texts: DataFrame, words: int, bound: np.uint64) -> DataFrame:
    """How many shingles of the first look only one class has: one (its digest), dead."""
    look = _first_shingles(texts, words, lambda s: s[:np.searchsorted(s, bound)] >> SHORTER)
    # A dead shingle's smallest and largest class are the same, which also tells whose it is.
    return (look.groupBy("s").agg(F.min("one").alias("one"), F.max("one").alias("last")).filter("one = last")
            .groupBy("one").agg(F.count("*").alias("dead")))


def _sets(texts: DataFrame, words: int, short: bool = False) -> DataFrame:
    """Per text: id, n, members; with ``short`` the distinct last 16 bits of the members, a quarter of their size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                sets = list(shingle_sets(part.column(1), words))
                n = [len(s) for s in sets]
                if short:
                    sets = [np.unique(s.astype(np.uint16)) for s in sets]
                ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
                members = np.concatenate(sets).view(np.int16 if short else np.int64)
                yield pa.record_batch([part.column(0), pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, members)],
                                      names=["id", "n", "members"])

    return texts.mapInArrow(run, f"id long, n long, members array<{'short' if short else 'long'}>")


def _least_of(n: Column, percent: int) -> Column:
    """Fewest shared members of a set of n with any similar one."""
    return F.ceil(n * percent / 100 - 1e-9)


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with n_a, n_b, m_a and m_b, the sizes and members of their sets."""
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("members").alias(f"m_{x}")), x)
    return pairs


def _possible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that don't differ too much in the short forms of their members; with the number they share.

    Different members may have the same short form, so sets differ by no less than their short forms do.
    """
    least = _least_shared(F.col("n_a"), F.col("n_b"), percent)
    return (_with_sets(pairs, outlines).withColumn("common", F.size(F.array_intersect("m_a", "m_b")))
            .filter((F.size("m_a") - F.col("common") <= F.col("n_a") - least)
                    & (F.size("m_b") - F.col("common") <= F.col("n_b") - least)).select("a", "b", "common"))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough, by counting what they share."""
    pairs = saved(pairs.select("a", "b"), "possible_pairs")
    whole = _sets(pick_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"), words)
    shared = F.size(F.array_intersect("m_a", "m_b"))
    return _with_sets(pairs, whole).filter(shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b")


def _unordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, its smaller id first."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _lists_to_join(posted: DataFrame, joined: DataFrame) -> DataFrame:
    """Postings, with their component, of the shingles whose list holds more than one component."""
    posted = (posted.join(joined, F.col("id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "id")).drop("node"))
    several = posted.groupBy("s").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    return posted.join(several.select("s"), "s")


def class_links(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of the classes that have links: node, component.

    ``classes`` has rep (the smallest id), n and one (the set's digest); ``texts`` has id and text.
    """
    bound = _bound(percent)
    may_differ = F.col("n") - _least_of(F.col("n"), percent)
    dead = _dead_counts(texts, words, bound)
    left = saved(classes.join(dead, "one", "left").filter(F.coalesce("dead", F.lit(0)) <= may_differ)
                 .select(F.col("rep").alias("id"), "n", "one"), "open_classes")

    with temporary(_first_shingles(pick_ids(texts, left, "id"), words, lambda s: s), "shingles") as shown:
        shared = shown.groupBy("s").agg(F.count("*").alias("df")).filter("df > 1")
        sets = (shown.join(shared, "s").groupBy("one").agg(F.sort_array(F.collect_set(F.struct("df", "s"))).alias("m"))
                .join(left, "one").withColumn("dead", F.col("n") - F.size("m")).filter(F.col("dead") <= may_differ))
        prefix = F.slice("m", 1, (may_differ + 1 - F.col("dead")).cast("int"))
        sets = saved(sets.select("id", "n", "dead", F.transform(prefix, lambda m: m["s"]).alias("prefix")), "sets")
    outlines = saved(_sets(pick_ids(texts, sets, "id"), words, short=True), "outlines")
    posted = sets.select("id", "n", "dead", F.posexplode("prefix").alias("place", "s"))

    near = Window.partitionBy("s").orderBy("dead", "n", "id")
    neighbours = posted.select(F.lag("id").over(near).alias("a"), F.col("id").alias("b")).filter("a <> b").distinct()
    closest = _possible(neighbours, outlines, percent).groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a"))
    links = saved(_verified(closest, texts, words, percent), "neighbour_links")

    # Copies that were changed in different places may not resemble each other, but do resemble the plainest one.
    open_lists = saved(_lists_to_join(posted, components(links)), "open_lists")
    plainest = open_lists.groupBy("s").agg(F.min(F.struct("dead", "id", "component")).alias("first"))
    to_plainest = (open_lists.join(plainest, "s").filter("first.component <> component")
                   .select(F.col("first.id").alias("a"), F.col("id").alias("b")))
    links = saved(links.union(_verified(_possible(_unordered(to_plainest), outlines, percent), texts, words, percent)), "plainest_links")

    posted = saved(_lists_to_join(open_lists.drop("component"), components(links)), "postings")
    x, y = posted.alias("x"), posted.alias("y")
    n_x, n_y = F.col("x.n"), F.col("y.n")
    shared = _least_shared(n_x, n_y, percent)
    # Before the first member that both have, neither set has more members than it may leave out.
    able = ((F.col("x.component") < F.col("y.component")) & (F.col("x.place") <= n_x - shared - F.col("x.dead"))
            & (F.col("y.place") <= n_y - shared - F.col("y.dead")))
    pairs = x.join(y, (F.col("x.s") == F.col("y.s")) & able).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    return components(links.union(_verified(_possible(pairs, outlines, percent), texts, words, percent)))


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Set size and group of every row: id, n_shingles, component_id.

    Two documents are linked when ``100 * shared >= percent * union`` of their distinct shingles; the
    group is the smallest id reachable by links, the row's own included.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Rows with a null id get a null group and link
    nothing.  Repeated rows each give one row.  Ids are whole numbers; other columns are ignored.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with batches_of(df.sparkSession, BATCH_TEXTS):
        return _groups(texts, words, percent).withColumnRenamed("id", id_col)


def _groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size and group of every text: id, n_shingles, component_id."""
    summaries = saved(_summaries(texts, words), "set_summaries")
    known = summaries.filter("id is not null and n > 0")
    key = ["n", "one", "two"]
    classes = saved(known.groupBy(*key).agg(F.min("id").alias("rep")), "set_classes")
    linked = class_links(classes.select("rep", "n", "one"), texts.filter("id is not null"), words, percent)
    groups = classes.join(linked, F.col("rep") == F.col("node"), "left").select(
        *[F.col(k).alias(f"_{k}") for k in key], F.coalesce("component", "rep").alias("component_id"))
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    rows = summaries.select("id", *key).join(groups, same[0] & same[1] & same[2], "left")
    return rows.select("id", F.col("n").alias("n_shingles"),
                       F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
