"""Pixel steps on decoded images (NumPy arrays, height x width x 3, uint8).

Small per-image helpers used inside Arrow batches by the image jobs; they never
see more than one image at a time.  Resampling is nearest or bilinear NumPy,
so results will not match an imaging library pixel for pixel.
"""

from __future__ import annotations

import math
import struct
import sys
import zlib
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def crop_dark_border(img: np.ndarray, tol: int = 7) -> np.ndarray:
    """Remove every row and column in which no channel exceeds ``tol`` (all-dark images kept)."""
    mask = img.max(axis=2) > tol
    rows, cols = mask.any(axis=1), mask.any(axis=0)
    if not rows.any() or not cols.any():
        return img
    return img[rows][:, cols]


def pad_square(img: np.ndarray) -> np.ndarray:
    """Centre the image on a black square canvas."""
    h, w = img.shape[:2]
    s = max(h, w)
    out = np.zeros((s, s, img.shape[2]), dtype=img.dtype)
    top, left = (s - h) // 2, (s - w) // 2
    out[top:top + h, left:left + w] = img
    return out


def centre_crop_square(img: np.ndarray) -> np.ndarray:
    h, w = img.shape[:2]
    s = min(h, w)
    top, left = (h - s) // 2, (w - s) // 2
    return img[top:top + s, left:left + s]


def circle_mask(img: np.ndarray, radius: float | None = None) -> np.ndarray:
    """Black out everything outside a centred circle (radius: half the smaller side by default)."""
    h, w = img.shape[:2]
    r = radius if radius is not None else min(h, w) / 2.0
    yy, xx = np.mgrid[0:h, 0:w]
    inside = (yy - (h - 1) / 2.0) ** 2 + (xx - (w - 1) / 2.0) ** 2 <= r * r
    out = img.copy()
    out[~inside] = 0
    return out


def fill_sides(img: np.ndarray, tol: int = 7) -> tuple[np.ndarray, int]:
    """Fill the dark parts left and right of each pixel row with its mirrored picture; also the number of pixels filled.

    A row's picture reaches from its first to its last pixel that isn't dark.  It is mirrored over and over until the
    row is full.  Rows that are dark throughout stay as they are.
    """
    h, w = img.shape[:2]
    bright = img.max(axis=2) > tol
    lit = bright.any(axis=1)
    first = np.where(lit, bright.argmax(axis=1), 0)[:, None]
    size = np.where(lit, w - bright[:, ::-1].argmax(axis=1), w)[:, None] - first
    step = (np.arange(w)[None, :] - first) % (2 * size)
    source = first + np.where(step < size, step, 2 * size - 1 - step)
    return np.take_along_axis(img, source[:, :, None], axis=1), int((w - size).sum())


@lru_cache(maxsize=16)
def _disc_places(side: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column inside the disc for every pixel of a square of this side (elliptical map)."""
    at = (2 * np.arange(side) + 1) / side - 1
    u, v = at[None, :], at[:, None]
    x, y = u * np.sqrt(1 - v ** 2 / 2), v * np.sqrt(1 - u ** 2 / 2)
    return np.floor((y + 1) * side / 2).astype(int), np.floor((x + 1) * side / 2).astype(int)


def disc_to_square(img: np.ndarray) -> np.ndarray:
    """Stretch the disc that touches a square image's sides until it fills the square; no pixels are blended."""
    return img[_disc_places(img.shape[0])]


def gaussian_blur(img: np.ndarray, sigma: float) -> np.ndarray:
    """Separable Gaussian blur with edge-normalised weights, as float."""
    def weights(n: int) -> np.ndarray:
        idx = np.arange(n)
        wmat = np.exp(-((idx[:, None] - idx[None, :]) ** 2) / (2 * sigma * sigma))
        return wmat / wmat.sum(axis=1, keepdims=True)

    h, w = img.shape[:2]
    f = img.astype(np.float64)
    wh, ww = weights(h), weights(w)
    return np.einsum("ij,jkc->ikc", wh, np.einsum("kl,jlc->jkc", ww, f))


def enhance_contrast(img: np.ndarray, sigma: float = 10.0) -> np.ndarray:
    """4 img - 4 blur(img) + 128, clipped to 0..255."""
    out = 4.0 * img.astype(np.float64) - 4.0 * gaussian_blur(img, sigma) + 128.0
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize (pixel centres aligned)."""
    h, w = img.shape[:2]
    ys = (np.arange(height) + 0.5) * h / height - 0.5
    xs = (np.arange(width) + 0.5) * w / width - 0.5
    y0 = np.clip(np.floor(ys).astype(int), 0, h - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, w - 1)
    y1, x1 = np.clip(y0 + 1, 0, h - 1), np.clip(x0 + 1, 0, w - 1)
    wy = np.clip(ys - y0, 0, 1)[:, None, None]
    wx = np.clip(xs - x0, 0, 1)[None, :, None]
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx) + f[y0][:, x1] * wx
    bot = f[y1][:, x0] * (1 - wx) + f[y1][:, x1] * wx
    return np.clip(np.rint(top * (1 - wy) + bot * wy), 0, 255).astype(np.uint8)


def rotate(img: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the centre (nearest neighbour), corners black."""
    h, w = img.shape[:2]
    t = math.radians(degrees)
    yy, xx = np.mgrid[0:h, 0:w]
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    sy = np.rint(cy + (yy - cy) * math.cos(t) - (xx - cx) * math.sin(t)).astype(int)
    sx = np.rint(cx + (yy - cy) * math.sin(t) + (xx - cx) * math.cos(t)).astype(int)
    ok = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
    out = np.zeros_like(img)
    out[ok] = img[sy[ok], sx[ok]]
    return out


def symmetric_crop(img: np.ndarray, share: float) -> np.ndarray:
    h, w = img.shape[:2]
    dy, dx = int(h * share / 2), int(w * share / 2)
    if h - 2 * dy < 1 or w - 2 * dx < 1:
        return img
    return img[dy:h - dy, dx:w - dx]


def zoom(img: np.ndarray, factor: float) -> np.ndarray:
    """Zoom in (factor > 1) around the centre, keeping the size."""
    h, w = img.shape[:2]
    if factor <= 1:
        return img
    crop = symmetric_crop(img, 1 - 1 / factor)
    return resize(crop, h, w)


def brightness_contrast(img: np.ndarray, brightness: float, contrast: float) -> np.ndarray:
    f = img.astype(np.float64)
    mean = f.mean()
    out = (f - mean) * contrast + mean * brightness
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def encode_png(img: np.ndarray) -> bytes:
    """8-bit RGB PNG, filter 0 on every row."""
    h, w = img.shape[:2]
    raw = b"".join(b"\x00" + img[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6))
            + chunk(b"IEND", b""))
