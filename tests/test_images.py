"""Screenshot jobs against plain-Python computations over the same images."""

import hashlib
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starfold.plans import media


def brute_scores(img):
    h, w, c, data = img["height"], img["width"], img["nChannels"], img["data"]
    grey = []
    for y in range(h):
        row = []
        for x in range(w):
            o = (y * w + x) * c
            if c == 1:
                row.append(data[o])
            else:
                b, g, r = data[o], data[o + 1], data[o + 2]
                row.append((r * 19595 + g * 38470 + b * 7471 + 32768) >> 16)
        grey.append(row)
    total = 0.0
    for y in range(1, h - 1):
        for x in range(1, w - 1):
            g = lambda yy, xx: grey[yy][xx] / 255
            hh = (g(y - 1, x - 1) + 2 * g(y - 1, x) + g(y - 1, x + 1)
                  - g(y + 1, x - 1) - 2 * g(y + 1, x) - g(y + 1, x + 1)) / 4
            vv = (g(y - 1, x - 1) + 2 * g(y, x - 1) + g(y + 1, x - 1)
                  - g(y - 1, x + 1) - 2 * g(y, x + 1) - g(y + 1, x + 1)) / 4
            total += math.sqrt(hh * hh + vv * vv)
    flat = [v for row in grey for v in row]
    lo, hi = min(flat), max(flat)
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    width = (hi - lo) / 6
    counts = [0] * 6
    for v in flat:
        k = 5
        for j in range(6):
            if lo + j * width <= v < lo + (j + 1) * width:
                k = j
                break
        counts[k] += 1
    return total / (w * h), counts, [lo + j * width for j in range(6)]


@pytest.fixture(scope="module")
def images(sf001):
    return pq.read_table(os.path.join(sf001, "screenshots.parquet")).to_pylist()


@pytest.fixture(scope="module")
def brute(images):
    return {row["path"]: brute_scores(row["image"]) for row in images}


def test_scores_match_plain_python(spark, sf001, brute):
    got = {r.path: r for r in media.image_complexity_scores(spark, sf001).collect()}
    assert set(got) == set(brute)
    for path, (edges, counts, los) in brute.items():
        assert got[path].edges == pytest.approx(edges, abs=1e-9)
        assert [e.n for e in got[path].histogram] == counts
        assert [e.lo for e in got[path].histogram] == pytest.approx(los)


def test_filters_and_grid_match_plain_python(spark, sf001, brute):
    non_blank = {p: v[0] for p, v in brute.items() if v[0] > 0}
    mean = sum(non_blank.values()) / len(non_blank)
    detailed = {p for p, e in non_blank.items() if e >= mean}
    got = {r.path for r in media.filter_detailed_images(spark, sf001).collect()}
    assert got == detailed
    varied = set()
    for p, (_, counts, _) in brute.items():
        if sum(sorted(counts, reverse=True)[:3]) / sum(counts) <= 0.93:
            varied.add(p)
    assert {r.path for r in media.filter_varied_images(spark, sf001).collect()} == varied
    kept = sorted(detailed & varied, key=lambda p: (hashlib.md5(f"0:{p}".encode()).hexdigest(), p))
    grid = media.collage_sample_grid(spark, sf001, cols=3, rows=1).orderBy("cell").collect()
    assert [r.path for r in grid] == kept[:3]
    assert [(r.grid_row, r.grid_col) for r in grid] == [(0, i) for i in range(len(grid))]


def test_compression_ratio_matches_plain_python(spark, sf001, images):
    got = {r.path: r for r in media.image_compression_ratio(spark, sf001).collect()}

    def coded_bytes(pixels: bytes, channels: int) -> int:
        steps = Counter((p - (pixels[i - channels] if i >= channels else 0)) % 256 for i, p in enumerate(pixels))
        return math.ceil(sum(n * math.log2(len(pixels) / n) for n in steps.values()) / 8)

    assert len(got) == len(images)
    for row in images:
        raw, channels, r = bytes(row["image"]["data"]), row["image"]["nChannels"], got[row["path"]]
        # Logarithms may differ in their last digit.
        assert abs(r.lossless_bytes - coded_bytes(raw, channels)) <= 1
        assert abs(r.lossy_bytes - coded_bytes(bytes(b & 0xF0 for b in raw), channels)) <= 1
        assert r.ratio == (r.lossy_bytes / r.lossless_bytes if r.lossless_bytes else None)


def test_thumbnails_keep_channels_and_sizes(spark, sf001, images):
    got = media.image_thumbnails(spark, sf001).collect()
    assert len(got) == 2 * len(images)
    source = {row["path"]: row["image"] for row in images}
    for r in got:
        assert (r.width, r.height) in ((150, 225), (400, 600))
        img, c = source[r.path], r.nChannels
        assert len(r.data) == r.width * r.height * c
        for y, x in ((0, 0), (r.height // 3, r.width // 2), (r.height - 1, r.width - 1)):
            pixel = bytes(r.data[(y * r.width + x) * c:][:c])
            if y >= r.scaled_height:
                assert pixel == b"\xff" * c
                continue
            at = (y * img["height"] // r.scaled_height) * img["width"] + x * img["width"] // r.width
            assert pixel == bytes(img["data"][at * c:][:c])
