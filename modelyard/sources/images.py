"""Decoding image files held in a binary column, inside Arrow batches.

Images are decoded where their rows live (``mapInPandas``), so pixels never
shuffle; only the fields asked for (size, channels, colour histograms, pixels)
leave the task.  The decoder reads 8-bit, non-interlaced PNG (grey, grey+alpha,
RGB, RGBA); anything else, or a truncated file, becomes an error row instead of
failing the job.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, StringType,
                               StructField, StructType)

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels per PNG colour type: grey, RGB, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


class ImageDecodeError(ValueError):
    pass


def _predicted(kind: np.ndarray, left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """What each pixel's filter adds to it: nothing, left, up, their mean, or the nearest of three (Paeth)."""
    p = left + up - corner
    a, b, c = np.abs(p - left), np.abs(p - up), np.abs(p - corner)
    paeth = np.where((a <= b) & (a <= c), left, np.where(b <= c, up, corner))
    return np.choose(kind[:, None], [np.zeros_like(left), left, up, (left + up) >> 1, paeth])


def _unfilter(raw: np.ndarray, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo the row filters along diagonals: a pixel needs only its left, upper and upper left neighbours.

    All pixels of a diagonal are computed at once, so an image takes height + width steps.
    """
    stride = width * bpp
    if raw.size < height * (stride + 1):
        raise ImageDecodeError("image data is truncated")
    rows = raw[:height * (stride + 1)].reshape(height, stride + 1)
    kind, line = rows[:, 0].astype(np.int64), rows[:, 1:].reshape(height, width, bpp).astype(np.int16)
    if kind.max(initial=0) > 4:
        raise ImageDecodeError(f"unknown PNG filter {kind.max()}")
    if not kind.any():
        return rows[:, 1:]
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    for t in range(height + width - 1):
        y = np.arange(max(0, t - width + 1), min(height, t + 1))
        x = t - y
        out[y + 1, x + 1] = (line[y, x] + _predicted(kind[y], out[y + 1, x], out[y, x + 1], out[y, x])) & 255
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """Decode a PNG to an ``height x width x channels`` uint8 array (RGB order)."""
    if data is None or len(data) < 8 or data[:8] != PNG_SIGNATURE:
        raise ImageDecodeError("not a PNG file")
    pos, idat, header = 8, [], None
    ended = False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        ctype = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise ImageDecodeError("chunk is truncated")
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13])
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None:
        raise ImageDecodeError("missing IHDR")
    width, height, depth, ctype_, _, _, interlace = header
    if depth != 8 or ctype_ not in PNG_CHANNELS or interlace != 0:
        raise ImageDecodeError(f"unsupported PNG (depth {depth}, colour type {ctype_}, interlace {interlace})")
    if not idat:
        raise ImageDecodeError("no image data")
    try:
        d = zlib.decompressobj()
        raw = d.decompress(b"".join(idat))
        if not d.eof:
            raise ImageDecodeError("compressed stream is truncated")
    except zlib.error as exc:
        raise ImageDecodeError(f"corrupt image data: {exc}") from exc
    if not ended:
        raise ImageDecodeError("file is truncated (no IEND)")
    ch = PNG_CHANNELS[ctype_]
    pix = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, width, ch)
    return pix.reshape(height, width, ch)


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Grey becomes three equal channels; alpha is dropped."""
    ch = img.shape[2]
    if ch == 1:
        return np.repeat(img, 3, axis=2)
    if ch == 2:
        return np.repeat(img[:, :, :1], 3, axis=2)
    return img[:, :, :3]


def map_pixels(images: DataFrame, change: Callable[[np.ndarray], tuple], fields: str) -> DataFrame:
    """``image_id`` and what ``change`` makes of each image's RGB pixels; files that don't decode are left out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for image_id, blob in zip(pdf["image_id"], pdf["content"]):
                try:
                    img = to_rgb(decode_png(bytes(blob) if blob is not None else None))
                except ImageDecodeError:
                    continue
                found.append((image_id, *change(img)))
            yield pd.DataFrame(found, columns=names)

    names = ["image_id", *(f.split()[0] for f in fields.split(", "))]
    return images.select("image_id", "content").mapInPandas(run, f"image_id string, {fields}")


PNG_END, JPEG_START, JPEG_END = b"IEND\xaeB`\x82", b"\xff\xd8\xff", b"\xff\xd9"


def load_photos(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as an image: path, image_id, ok, format, height, width and mean channel values.

    Files without a single byte don't appear, because Spark's file readers skip them.
    Spark's image source decodes JPEG and PNG, told apart by their first bytes.  A file is ok if it decodes and also
    ends as its format demands, since decoders fill up what is missing at the end of a cut-off file.
    """
    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, height, width, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                pixels = np.frombuffer(data, np.uint8).reshape(-1, n)[:, :3]  # blue, green, red, or grey alone
                rows.append((path, height, width, *(float(m) for m in np.broadcast_to(pixels.mean(axis=0), 3)[::-1])))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.float64()] * 3]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  names=["path", "height", "width", "mean_red", "mean_green", "mean_blue"])

    path = F.col("_metadata.file_path").alias("path")
    found = (spark.read.format("image").option("recursiveFileLookup", "true").load(root)
             .select(path, "image.height", "image.width", "image.nChannels", "image.data").filter("height > 0")
             .mapInArrow(means, "path string, height int, width int, mean_red double, mean_green double, mean_blue double"))
    starts, ends = (lambda mark: F.startswith(F.col("content"), F.lit(mark))), (lambda mark: F.endswith(F.col("content"), F.lit(mark)))
    kind = F.when(starts(PNG_SIGNATURE) & ends(PNG_END), "png").when(starts(JPEG_START) & ends(JPEG_END), "jpeg")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(path, kind.alias("kind")))
    ok = F.col("kind").isNotNull() & F.col("height").isNotNull()
    # A name without its folders and without its last extension.
    name = F.regexp_replace(F.substring_index(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/", -1), r"\.[^.]*$", "")
    rows = files.join(found, "path", "left")
    return rows.select("path", name.alias("image_id"), ok.alias("ok"), F.when(ok, F.col("kind")).alias("format"),
                       *[F.when(ok, F.col(c)).alias(c) for c in ("height", "width", "mean_red", "mean_green", "mean_blue")])


DECODED_FIELDS = [
    StructField("ok", BooleanType()), StructField("error", StringType()),
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("n_channels", IntegerType()),
]


def decode_images(df: DataFrame, content: str = "content", keep: Sequence[str] = (),
                  histogram: bool = False, pixels: bool = False) -> DataFrame:
    """Decode ``content`` per row: ``keep..., ok, error, height, width, n_channels``.

    With ``histogram`` adds ``hist`` (768 counts: red, green, blue values 0-255);
    with ``pixels`` adds ``pixels`` (RGB bytes, row-major).  Undecodable rows keep
    ``ok = false`` and an error text.
    """
    keep = list(keep)
    in_schema = df.select(*keep).schema
    fields = list(in_schema.fields) + list(DECODED_FIELDS)
    if histogram:
        fields.append(StructField("hist", ArrayType(IntegerType())))
    if pixels:
        fields.append(StructField("pixels", BinaryType()))
    out_schema = StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            recs = []
            for blob in pdf["_content"]:
                rec = {"ok": False, "error": None, "height": None, "width": None, "n_channels": None}
                if histogram:
                    rec["hist"] = None
                if pixels:
                    rec["pixels"] = None
                try:
                    img = decode_png(bytes(blob) if blob is not None else None)
                    rec.update(ok=True, height=int(img.shape[0]), width=int(img.shape[1]),
                               n_channels=int(img.shape[2]))
                    if histogram or pixels:
                        rgb = to_rgb(img)
                        if histogram:
                            rec["hist"] = np.concatenate(
                                [np.bincount(rgb[:, :, k].ravel(), minlength=256) for k in range(3)]
                            ).astype(np.int32).tolist()
                        if pixels:
                            rec["pixels"] = rgb.tobytes()
                except ImageDecodeError as exc:
                    rec["error"] = str(exc)
                recs.append(rec)
            res = pd.DataFrame(recs, columns=[f.name for f in DECODED_FIELDS]
                               + (["hist"] if histogram else []) + (["pixels"] if pixels else []))
            front = pdf[keep].reset_index(drop=True)
            yield pd.concat([front, res], axis=1)

    return df.select(*keep, df[content].alias("_content")).mapInPandas(run, out_schema)
