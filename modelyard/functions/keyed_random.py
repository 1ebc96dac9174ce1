"""Keyed randomness: draws that depend only on (seed, replicate, key).

A draw is a function of the row's key, never of partitioning, row order or
retries, so reruns, repartitioning and lost executors give the same sample, and
the same formula can be written in DuckDB for checks:

    uniform = (first 8 hex digits of md5('seed:part:...:key') + 0.5) / 2**32
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parts(*parts) -> list[Column]:
    out = []
    for p in parts:
        if isinstance(p, Column):
            out.append(p.cast("string"))
        else:
            out.append(F.lit(str(p)))
    return out


def uniform(*parts) -> Column:
    """A uniform draw in (0, 1) from md5 of the ``:``-joined parts (keys as text)."""
    digest = F.md5(F.concat_ws(":", *_parts(*parts)))
    hi = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (hi + F.lit(0.5)) / F.lit(float(2 ** 32))


def _uniforms(texts: list[bytes]) -> np.ndarray:
    """The draws of ``uniform`` for joined parts."""
    digests = b"".join([hashlib.md5(t).digest() for t in texts])
    return (np.frombuffer(digests, ">u4")[::4] + 0.5) / 2.0 ** 32


def partly_null_uniforms(n: int, seed: int, key: Column) -> Column:
    """Array of ``n`` draws ``uniform(seed, i, key)``, each null where ``uniform(seed, 'null', i, key) < i / 2n``.

    Thousands of draws a row are made in Python, where a digest costs a fraction of Spark's text functions.
    """
    @F.arrow_udf("array<double>")
    def draw(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shares, starts = np.arange(n) / (2.0 * n), [b"%d:%d" % (seed, i) for i in range(n)]
        null_starts = [b"%d:null:%d" % (seed, i) for i in range(n)]
        for column in columns:
            out = np.zeros((len(column), n))
            given = np.zeros((len(column), n), dtype=bool)
            for row, text in enumerate(column.to_pylist()):
                end = b"" if text is None else b":" + text.encode()
                given[row] = _uniforms([s + end for s in null_starts]) >= shares
                out[row, given[row]] = _uniforms([starts[i] + end for i in np.flatnonzero(given[row])])
            yield pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * n,
                                           pa.array(out.ravel(), mask=~given.ravel()))

    return draw(key.cast("string"))


def standard_normal(*parts) -> Column:
    """Box-Muller transform of two keyed uniforms (streams ``...:u1`` and ``...:u2``)."""
    u1 = uniform(*parts, "u1")
    u2 = uniform(*parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def poisson_one(*parts, max_k: int = 20) -> Column:
    """Poisson(1) count by inverse CDF of a keyed uniform (bootstrap copy count)."""
    return _poisson_count(uniform(*parts), max_k)


def poisson_counts(replicates: int, seed: int, key: Column) -> Column:
    """Array of ``poisson_one(seed, replicate, key)`` for all replicates, with one draw each."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), lambda r: uniform(seed, r, key))
    return F.transform(draws, lambda u: _poisson_count(u, 20))


def _poisson_count(u: Column, max_k: int) -> Column:
    cdf = 0.0
    term = math.exp(-1.0)
    expr = None
    for k in range(max_k):
        cdf += term
        term /= (k + 1)
        cond = u <= F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(max_k)).cast("int")
