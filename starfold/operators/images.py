"""Screenshot analytics: complexity scores, selection filters, collage grid, thumbnails.

Pixel work runs in ``mapInPandas`` with NumPy, one image at a time inside
Arrow batches; everything else (filters, sampling, grid cells) is plain
column expressions. Images arrive as Spark's image struct: row-major pixels
in B, G, R(, A) order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators.sampling import seeded_digest

BINS = 6

# Python tasks receive this module's functions by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grey_levels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Integer grey 0..255 per pixel: ITU-R 601 weights in 16-bit fixed point, alpha ignored."""
    px = np.frombuffer(data, dtype=np.uint8)
    if channels == 1:
        return px[: height * width].reshape(height, width).astype(np.int64)
    px = px[: height * width * channels].reshape(height, width, channels).astype(np.int64)
    b, g, r = px[..., 0], px[..., 1], px[..., 2]
    return (r * 19595 + g * 38470 + b * 7471 + 32768) >> 16


def edge_score(grey: np.ndarray) -> float:
    """Mean Sobel gradient magnitude on grey / 255, kernels divided by 4, border pixels 0."""
    h, w = grey.shape
    if h < 3 or w < 3:
        return 0.0
    g = grey.astype(np.float64) / 255.0
    top, mid, bot = g[:-2], g[1:-1], g[2:]
    horiz = ((top[:, :-2] + 2 * top[:, 1:-1] + top[:, 2:])
             - (bot[:, :-2] + 2 * bot[:, 1:-1] + bot[:, 2:])) / 4.0
    left, right = g[:, :-2], g[:, 2:]
    vert = ((left[:-2] + 2 * left[1:-1] + left[2:])
            - (right[:-2] + 2 * right[1:-1] + right[2:])) / 4.0
    return float(np.sqrt(horiz * horiz + vert * vert).sum() / (w * h))


def grey_histogram(grey: np.ndarray, bins: int = BINS) -> tuple[list[int], list[float]]:
    """Pixel counts of ``bins`` equal bins over the image's own grey range, and left edges."""
    lo, hi = float(grey.min()), float(grey.max())
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)]
    place = np.searchsorted(np.asarray(edges[1:]), grey.ravel().astype(np.float64), side="right")
    counts = np.bincount(place, minlength=bins)[:bins]
    return [int(c) for c in counts], edges


SCORE_FIELDS = (
    [T.StructField("path", T.StringType()), T.StructField("width", T.IntegerType()),
     T.StructField("height", T.IntegerType()), T.StructField("edges", T.DoubleType())]
    + [T.StructField(f"n{i}", T.LongType()) for i in range(BINS)]
    + [T.StructField(f"lo{i}", T.DoubleType()) for i in range(BINS)]
)


def _score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, h, w, c, data in zip(pdf["path"], pdf["height"], pdf["width"],
                                       pdf["nChannels"], pdf["data"]):
            grey = grey_levels(bytes(data), int(h), int(w), int(c))
            counts, edges = grey_histogram(grey)
            rows.append([path, int(w), int(h), edge_score(grey)] + counts + edges)
        yield pd.DataFrame(rows, columns=[f.name for f in SCORE_FIELDS])


def complexity_scores(images: DataFrame) -> DataFrame:
    """Per image: width, height, mean edge strength and the six-bin grey histogram."""
    pixels = images.select("path", "image.height", "image.width", "image.nChannels",
                           "image.data")
    flat = pixels.mapInPandas(_score_batches, T.StructType(SCORE_FIELDS))
    histogram = F.array(*[F.struct(F.col(f"n{i}").alias("n"), F.col(f"lo{i}").alias("lo"))
                          for i in range(BINS)])
    return flat.select("path", "width", "height", "edges", histogram.alias("histogram"))


def detailed(scores: DataFrame) -> DataFrame:
    """Non-blank images whose edge score reaches the mean of the non-blank ones."""
    non_blank = scores.filter(F.col("edges") > 0)
    mean = non_blank.select(F.avg("edges")).scalar()
    return non_blank.filter(F.col("edges") >= mean).select("path", "edges")


def top3_share(histogram) -> Column:
    """Share of pixels in the three fullest histogram bins."""
    h = F.col(histogram) if isinstance(histogram, str) else histogram
    counts = F.transform(h, lambda e: e["n"])
    top3 = F.slice(F.sort_array(counts, asc=False), 1, 3)
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.aggregate(top3, F.lit(0).cast("long"), lambda a, x: a + x) / total


def varied(scores: DataFrame, max_share: float = 0.93) -> DataFrame:
    """Images whose three fullest bins hold at most ``max_share`` of pixels."""
    shared = scores.select("path", top3_share("histogram").alias("top3_share"))
    return shared.filter(F.col("top3_share") <= F.lit(max_share))


def sample_grid(paths: DataFrame, cols: int = 24, rows: int = 5, seed=0) -> DataFrame:
    """A repeatable hash-ordered sample of ``cols * rows`` images, each with a grid cell."""
    keyed = paths.select("path", seeded_digest(seed, "path").alias("_digest"))
    picked = keyed.orderBy("_digest", "path").limit(cols * rows)
    # At most ``cols * rows`` rows: one small ordered window numbers the cells.
    cell = (F.row_number().over(Window.orderBy("_digest", "path")) - 1).cast("int")
    return (picked.select("path", cell.alias("cell"))
            .select("path", "cell", F.floor(F.col("cell") / cols).cast("int").alias("grid_row"),
                    F.pmod(F.col("cell"), F.lit(cols)).cast("int").alias("grid_col")))


def scaled_height(width: int, src_w: int, src_h: int) -> int:
    """Height after scaling to ``width``, rounded up."""
    return int(math.ceil(width * src_h / src_w))


def thumbnail(data: bytes, h: int, w: int, c: int, out_w: int, out_h: int) -> bytes:
    """Scale to ``out_w`` wide (nearest neighbour), paste top-left on white, crop or pad to ``out_h``."""
    px = np.frombuffer(data, dtype=np.uint8)[: h * w * c].reshape(h, w, c)
    new_h = scaled_height(out_w, w, h)
    ys = np.minimum((np.arange(new_h) * h) // new_h, h - 1)
    xs = np.minimum((np.arange(out_w) * w) // out_w, w - 1)
    scaled = px[ys][:, xs]
    canvas = np.full((out_h, out_w, c), 255, dtype=np.uint8)
    keep = min(out_h, new_h)
    canvas[:keep] = scaled[:keep]
    return canvas.tobytes()


THUMBNAIL_SIZES = ((150, 225), (400, 600))
THUMBNAILS_PER_FRAME = 16  # rows handed back to Spark at a time, some 10 MB of pixels

THUMB_FIELDS = [
    T.StructField("path", T.StringType()), T.StructField("size", T.StringType()),
    T.StructField("scaled_height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("nChannels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
]


def thumbnails(images: DataFrame, sizes=THUMBNAIL_SIZES) -> DataFrame:
    """One thumbnail per image and size, as raw pixels in the image's channel order."""
    sizes = tuple(sizes)

    def run(batches):
        fields = [f.name for f in THUMB_FIELDS]
        for pdf in batches:
            rows = []
            for path, h, w, c, data in zip(pdf["path"], pdf["height"], pdf["width"],
                                           pdf["nChannels"], pdf["data"]):
                rows += [[path, f"{out_w}x{out_h}", scaled_height(out_w, int(w), int(h)), out_w,
                          out_h, int(c), thumbnail(data, int(h), int(w), int(c), out_w, out_h)]
                         for out_w, out_h in sizes]
                if len(rows) >= THUMBNAILS_PER_FRAME:
                    yield pd.DataFrame(rows, columns=fields)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=fields)

    pixels = images.select("path", "image.height", "image.width", "image.nChannels",
                           "image.data")
    return pixels.mapInPandas(run, T.StructType(THUMB_FIELDS))


def compression_ratio(images: DataFrame, keep_bits: int = 4) -> DataFrame:
    """Lossy over lossless compressed size per image.

    Both are the bytes an entropy coder needs for the differences between neighbouring pixels; lossy first
    keeps only the top ``keep_bits`` bits of every channel. Busy pictures keep much of their size after
    quantizing; flat ones shrink to little. The ratio of an image without any difference is null.
    """
    mask = (0xFF << (8 - keep_bits)) & 0xFF

    def counts(pixels: np.ndarray, channels: int) -> np.ndarray:
        steps = pixels.copy()
        steps[channels:] -= pixels[:-channels]
        return np.bincount(steps, minlength=256)

    def run(batches):
        for pdf in batches:
            pixels = [np.frombuffer(data, dtype=np.uint8) for data in pdf["data"]]
            yield pd.DataFrame({"path": pdf["path"],
                                "lossless": [counts(p, c) for p, c in zip(pixels, pdf["nChannels"])],
                                "lossy": [counts(p & mask, c) for p, c in zip(pixels, pdf["nChannels"])]})

    def coded_bytes(counted: str) -> Column:
        total = F.aggregate(counted, F.lit(0).cast("long"), lambda s, n: s + n)
        bits = F.aggregate(counted, F.lit(0.0), lambda s, n: s + F.when(n > 0, n * F.log2(total / n)).otherwise(0.0))
        return F.ceil(bits / 8).cast("long")

    counted = images.select("path", "image.nChannels", "image.data").mapInPandas(
        run, "path string, lossless array<long>, lossy array<long>")
    sizes = counted.select("path", coded_bytes("lossless").alias("lossless_bytes"),
                           coded_bytes("lossy").alias("lossy_bytes"))
    return sizes.withColumn("ratio", F.try_divide(F.col("lossy_bytes").cast("double"), "lossless_bytes"))


def list_files(images: DataFrame, contains: str = ".hp.") -> DataFrame:
    """Non-empty image files whose path contains a text, with their sizes."""
    size = F.octet_length(F.col("image.data"))
    return (images.filter(F.col("path").contains(contains) & (size >= 1))
            .select("path", size.cast("long").alias("num_bytes")))
