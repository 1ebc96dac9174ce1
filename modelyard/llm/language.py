"""Language identification that weighs the text against what surrounds it.

Four kinds of evidence are combined by Bayes' rule:

* the text: likelihood of its letter triples under each language's model,
* the language that the page or record declares,
* the suffix of its address,
* its host: how the languages of the host's other texts are spread, smoothed towards the
  host's domain, and that towards all texts.

A long text decides by itself; a short one leans on the rest.  The letter models are trained on
the given texts, with the declared languages as noisy labels.  How far declarations and suffixes can
be trusted is counted from the texts that are clear by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byteblocks import Block, text_blocks
from modelyard.llm.tables import saved
from modelyard.tables import read_table

UNKNOWN = "und"
GRAMS = 1 << 13
# Neighbouring triples share letters, so each one counts for a third.
GRAM_WEIGHT = 1 / 3
# A language gets a model once so many rows declare it, however large the table is.
LEAST_DECLARED = 5
LEAST_SUFFIX = 0.001
CLEAR = 0.99
HOST_STRENGTH = 5.0
DOMAIN_STRENGTH = 20.0

# Letters keep their lower-case byte, all else becomes a blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)

PAGE_NOISE = r"(?is)<(script|style|nav|footer|head)\b[^>]*>.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples and the row of each one; triples that start with two blanks are left out."""
    b = _FOLD[block.data]
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, second, third = b[:-2], b[1:-1], b[2:]
    gram = (first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77) + third * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    row = np.repeat(np.arange(block.rows), np.diff(block.starts))
    keep = (row[:-2] == row[2:]) & ~((second == 32) & ((first == 32) | (third == 32)))
    return gram[keep].astype(np.int64), row[:-2][keep]


def gram_counts(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """Counts of each letter triple per declared language, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * GRAMS, dtype=np.int64)
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in text_blocks(batch.column(1)):
                gram, row = _grams(block)
                total += np.bincount(label[block.first + row] * GRAMS + gram, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    label = F.array_position(F.array(*map(F.lit, languages)), F.col("declared")).cast("int") - 1
    known = rows.filter(F.col("declared").isin(languages)).select(label.alias("label"), "text")
    out = np.zeros(len(languages) * GRAMS)
    # One row per language and triple: a fixed number, whatever the corpus.
    for r in known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out.reshape(len(languages), GRAMS)


def text_likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """``rows`` without their text, with what it says: letters (bytes of them), log likelihood and chance per language.

    ``best`` is the most likely language's place, or null without any letters; then all chances are 0.
    """
    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept] + ["letters long", "best int", "likelihood array<double>", "alone array<double>"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            sums = np.zeros((batch.num_rows, len(model)))
            for block in text_blocks(batch.column("text")):
                gram, row = _grams(block)
                own = slice(block.first, block.first + block.rows)
                n[own] = np.diff(np.concatenate([[0], np.cumsum(_FOLD[block.data] != 32)])[block.starts])
                for i, logs in enumerate(model):
                    sums[own, i] = np.bincount(row, weights=logs[gram], minlength=block.rows)
            ends = pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(model))
            alone = _shares(sums) * (n > 0)[:, None]
            yield pa.record_batch([*[batch.column(f.name) for f in kept], pa.array(n),
                                   pa.array(sums.argmax(axis=1).astype(np.int32), mask=n == 0),
                                   pa.ListArray.from_arrays(ends, pa.array(sums.ravel())),
                                   pa.ListArray.from_arrays(ends, pa.array(alone.ravel()))],
                                  names=[f.name for f in kept] + ["letters", "best", "likelihood", "alone"])

    return rows.mapInArrow(score, schema)


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities from log weights, row by row."""
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def _log_table(counts: dict[tuple[str, int], float], n: int) -> dict[str, np.ndarray]:
    """For each level, the smoothed log chance to see it with each language."""
    levels = sorted({level for level, _ in counts})
    table = np.array([[counts.get((level, i), 0.0) + 1 for i in range(n)] for level in levels]).reshape(-1, n)
    return dict(zip(levels, np.log(table / table.sum(axis=0))))


def identify(df: DataFrame, id_col: str, text: Column, declared: Column, suffix: Column | None = None,
             host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """The language of each row: id, lang, probability, text_lang (what the text alone says).

    A text without letters, an empty one or null gets ``und`` with probability 0.  Missing
    declarations, suffixes and hosts just add nothing.  If no row declares a language, all are ``und``.
    Repeated rows each give one row; other columns are ignored.
    """
    none = F.lit(None).cast("string")
    rows = df.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.lower(F.regexp_extract(F.trim(declared), r"^([A-Za-z]{2,3})\b", 1)).alias("declared"),
        F.lower(suffix if suffix is not None else none).alias("suffix"),
        F.lower(host if host is not None else none).alias("host"),
        F.lower(domain if domain is not None else none).alias("domain"))
    counted = rows.filter("declared != ''").groupBy("declared").count()
    languages = sorted(r["declared"] for r in counted.filter(F.col("count") >= LEAST_DECLARED).collect())
    if not languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("probability"),
                           F.lit(UNKNOWN).alias("text_lang"))
    counts = gram_counts(rows, languages)
    # Each language's model is smoothed towards the triples of all languages.
    overall = (counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * GRAMS)
    model = np.log((counts + 50 * overall) / (counts.sum(axis=1, keepdims=True) + 50)) * GRAM_WEIGHT
    scored = saved(text_likelihoods(rows, model), "text_likelihoods")
    n = len(languages)
    places = range(n)

    clear = scored.filter(F.array_max("alone") >= CLEAR)
    of_declared = _log_table({(r["declared"], r["best"]): r["count"] for r in clear.filter(F.col("declared").isin(languages))
                              .groupBy("declared", "best").count().collect()}, n)
    suffixes = clear.filter("suffix != ''").groupBy("suffix", "best").count()
    least = LEAST_SUFFIX * clear.count()
    common = suffixes.groupBy("suffix").agg(F.sum("count").alias("all")).filter(F.col("all") >= least).select("suffix")
    of_suffix = _log_table({(r["suffix"], r["best"]): r["count"] for r in suffixes.join(common, "suffix").collect()}, n)

    totals = scored.agg(*[F.sum(F.col("alone")[i]) for i in places]).first()
    base = np.array([(t or 0.0) + 1.0 for t in totals])
    base /= base.sum()
    hosts = (scored.filter("host is not null").groupBy("domain", "host")
             .agg(F.array(*[F.sum(F.col("alone")[i]) for i in places]).alias("of_host")))
    domains = (hosts.groupBy(F.col("domain").alias("_domain"))
               .agg(F.array(*[F.sum(F.col("of_host")[i]) for i in places]).alias("of_domain")))
    known = (hosts.join(domains, F.col("domain").eqNullSafe(F.col("_domain")))
             .select(F.col("host").alias("_host"), "_domain", "of_host", "of_domain"))
    rows = scored.join(known, (F.col("host") == F.col("_host")) & F.col("domain").eqNullSafe(F.col("_domain")), "left")

    @F.pandas_udf("lang string, probability double, text_lang string")
    def fuse(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"lang": [], "probability": [], "text_lang": []})
        nothing = np.zeros(n)
        names = np.array([*languages, UNKNOWN], dtype=object)
        alone = np.stack(rows["alone"])
        # A row's own text is taken out of its host's and its domain's counts.
        near, wide = (np.maximum(np.stack([nothing if x is None else x for x in rows[c]]) - alone, 0)
                      for c in ("of_host", "of_domain"))
        prior = (wide + DOMAIN_STRENGTH * base) / (wide.sum(axis=1, keepdims=True) + DOMAIN_STRENGTH)
        prior = (near + HOST_STRENGTH * prior) / (near.sum(axis=1, keepdims=True) + HOST_STRENGTH)
        logs = np.log(prior) + np.stack(rows["likelihood"])
        logs += np.stack([of_declared.get(x, nothing) for x in rows["declared"]])
        logs += np.stack([of_suffix.get(x, nothing) for x in rows["suffix"]])
        shares, some = _shares(logs), rows["letters"].to_numpy() > 0
        return pd.DataFrame({"lang": names[np.where(some, shares.argmax(axis=1), n)],
                             "probability": np.where(some, shares.max(axis=1), 0.0),
                             "text_lang": names[np.where(some, alone.argmax(axis=1), n)]})

    evidence = F.struct("letters", "declared", "suffix", "likelihood", "alone", "of_host", "of_domain")
    return rows.select(F.col("id").alias(id_col), fuse(evidence).alias("found")).select(id_col, "found.*")


def identify_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page from its text, html lang attribute, address suffix and host."""
    pages = read_table(spark, sf_dir, "pages")
    host = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    host = F.when(host != "", host)
    return identify(
        pages, "page_id", text=F.regexp_replace("html", PAGE_NOISE, " "),
        declared=F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", 1),
        suffix=F.substring_index(host, ".", -1), host=host, domain=F.substring_index(host, ".", -2))
