"""Image files and pixel steps against plain loops on small made-up pictures."""

from __future__ import annotations

import math
import os
import struct
import zlib

import numpy as np
import pytest
from modelyard.sources import pixels as px
from modelyard.sources.images import ImageDecodeError, decode_png, load_photos, map_pixels


def filtered_png(img: np.ndarray, kinds: list[int]) -> bytes:
    """A PNG whose rows use the given filters."""
    h, w, n = img.shape
    flat, rows = img.reshape(h, w * n).astype(int), []
    for y in range(h):
        up = flat[y - 1] if y else np.zeros(w * n, int)
        row = []
        for i in range(w * n):
            a, b, c = (flat[y][i - n] if i >= n else 0), up[i], (up[i - n] if i >= n else 0)
            nearest = min((abs(a + b - c - v), k, v) for k, v in enumerate((a, b, c)))[2]
            row.append((flat[y][i] - [0, a, b, (a + b) // 2, nearest][kinds[y]]) % 256)
        rows.append(bytes([kinds[y], *row]))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    head = struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2, 4: 6}[n], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("shape", [(7, 5, 3), (1, 9, 3), (9, 1, 1), (6, 6, 4)])
def test_png_filters(shape):
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, shape, dtype=np.uint8)
    for kinds in ([k] * shape[0] for k in range(5)):
        assert (decode_png(filtered_png(img, kinds)) == img).all()
    mixed = filtered_png(img, [int(k) for k in rng.integers(0, 5, shape[0])])
    assert (decode_png(mixed) == img).all()
    with pytest.raises(ImageDecodeError):
        decode_png(mixed[:-9])


def mirrored_row(row):
    lit = [i for i, p in enumerate(row) if max(p) > 7]
    if not lit:
        return row
    picture = row[lit[0]:lit[-1] + 1]
    left, right, flip = [], [], True
    while len(left) < len(row):
        left = (picture[::-1] if flip else picture) + left
        right += picture[::-1] if flip else picture
        flip = not flip
    return left[len(left) - lit[0]:] + picture + right[:len(row) - lit[-1] - 1]


def test_sides_take_the_mirrored_picture():
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, (40, 23, 3), dtype=np.uint8)
    for y in range(40):
        a = rng.integers(0, 23)
        img[y, :a] = 7
        img[y, rng.integers(a, 24):] = 0
    out, filled = px.fill_sides(img)
    want = [mirrored_row([tuple(int(v) for v in p) for p in row]) for row in img]
    assert [[tuple(int(v) for v in p) for p in row] for row in out] == want
    flipped, same = px.fill_sides(img[:, ::-1])
    assert (flipped == out[:, ::-1]).all() and filled == same > 0


def test_disc_fills_the_square():
    img = np.random.default_rng(3).integers(0, 256, (17, 17, 3), dtype=np.uint8)
    out = px.disc_to_square(img)
    for i in range(17):
        for j in range(17):
            u, v = (2 * j + 1) / 17 - 1, (2 * i + 1) / 17 - 1
            x, y = u * math.sqrt(1 - v * v / 2), v * math.sqrt(1 - u * u / 2)
            assert (out[i, j] == img[math.floor((y + 1) * 17 / 2), math.floor((x + 1) * 17 / 2)]).all()


def test_photos_are_told_by_content(spark, scratch):
    img = np.zeros((4, 6, 3), dtype=np.uint8)
    img[:, :, 0], img[:, :3, 1] = 200, 100
    png = px.encode_png(img)
    os.makedirs(f"{scratch}/a/b")
    for name, content in {"a/b/x 1.jpeg": png, "a/y.v2.png": png[:-5], "z.png": b"no", "noise.png": b"\xff\xd8\xff12\xff\xd9"}.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content)
    got = {r.image_id: tuple(r)[2:] for r in load_photos(spark, scratch).collect()}
    bad = (False, *[None] * 6)
    assert got == {"x 1": (True, "png", 4, 6, 200.0, 50.0, 0.0), "y.v2": bad, "z": bad, "noise": bad}


def test_undecodable_images_are_left_out(spark):
    rows = [("a", px.encode_png(np.ones((2, 3, 3), np.uint8))), ("b", None), ("c", b"no")]
    df = spark.createDataFrame(rows, "image_id string, content binary")
    assert [tuple(r) for r in map_pixels(df, lambda img: (img.shape[1],), "width int").collect()] == [("a", 3)]
