"""Media jobs: screenshot work lists, scores, filters and the header collage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions import text
from starfold.operators import images
from starfold.plans import catalog
from starfold.sources.tables import read_table, write_table

DEFAULT_SITE = "https://github.com"


def image_complexity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean edge strength and six-bin grey histogram of every screenshot."""
    return images.complexity_scores(read_table(spark, tables_dir, "screenshots"))


def run_image_scores(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the scores table under ``out_dir``."""
    return write_table(image_complexity_scores(spark, tables_dir), out_dir, "image_scores")


def filter_detailed_images(spark: SparkSession, tables_dir: str,
                           scores: DataFrame | None = None) -> DataFrame:
    """Screenshots with above-average detail among the non-blank ones."""
    scores = scores if scores is not None else image_complexity_scores(spark, tables_dir)
    return images.detailed(scores)


def filter_varied_images(spark: SparkSession, tables_dir: str,
                         scores: DataFrame | None = None) -> DataFrame:
    """Screenshots whose three fullest grey bins hold at most 93% of pixels."""
    scores = scores if scores is not None else image_complexity_scores(spark, tables_dir)
    return images.varied(scores)


def collage_sample_grid(spark: SparkSession, tables_dir: str, cols: int = 24, rows: int = 5,
                        seed=0) -> DataFrame:
    """A repeatable sample of detailed, varied screenshots placed on the collage grid."""
    scores = image_complexity_scores(spark, tables_dir)
    kept = (images.detailed(scores).select("path")
            .join(images.varied(scores).select("path"), "path", "left_semi"))
    return images.sample_grid(kept, cols, rows, seed)


def image_thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """150x225 and 400x600 thumbnails of every screenshot."""
    return images.thumbnails(read_table(spark, tables_dir, "screenshots"))


def image_compression_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lossy-to-lossless compressed size ratio of every screenshot."""
    return images.compression_ratio(read_table(spark, tables_dir, "screenshots"))


def list_image_files(spark: SparkSession, tables_dir: str, contains: str = ".hp.") -> DataFrame:
    """Non-empty screenshot files whose path contains ``contains``."""
    return images.list_files(read_table(spark, tables_dir, "screenshots"), contains)


def media_manifest(spark: SparkSession, tables_dir: str, site: str = DEFAULT_SITE,
                   candidates: DataFrame | None = None) -> DataFrame:
    """Capture, resize and optimize steps for each candidate's homepage and README.

    Candidates are the screenshot work list (bounded by its limit), so only
    their pages are scanned for README links.
    """
    if candidates is None:
        candidates = catalog.screenshot_candidates(spark, tables_dir)
    repos = read_table(spark, tables_dir, "repos").select("repo_id", "name", "homepage")
    projects = candidates.select("repo_id").join(repos, "repo_id")
    pages = (read_table(spark, tables_dir, "repo_pages")
             .join(projects.select("name"), "name", "left_semi")
             .select("name", text.readme_path("html").alias("readme_path"),
                     F.struct("fetched_at", "html").alias("_order")))
    latest = pages.groupBy("name").agg(F.max_by("readme_path", "_order").alias("readme_path"))
    with_links = projects.join(latest, "name", "left")
    readme = F.coalesce(F.concat(F.lit(site), F.col("readme_path")),
                        text.project_url("name", site))
    page_rows = F.filter(F.array(
        F.struct(F.lit("hp").alias("page"), F.col("homepage").alias("url")),
        F.struct(F.lit("readme").alias("page"), readme.alias("url"))),
        lambda p: p["url"] != F.lit(""))
    per_page = with_links.select("repo_id", text.hashid("name").alias("hashid"),
                                 F.explode(page_rows).alias("p"))

    def image(folder, ext):
        return text.asset_path(folder, "hashid", F.col("p.page"), ext)

    full = image("fs", "png")
    none = F.lit(None).cast("int")

    def step(n, action, source, destination, width, height):
        return F.struct(F.lit(n).alias("step"), F.lit(action).alias("action"),
                        source.alias("source"), destination.alias("destination"),
                        width.cast("int").alias("width"), height.cast("int").alias("height"))

    steps = F.array(
        step(1, "capture", F.col("p.url"), full, none, none),
        step(2, "resize", full, image("ts", "jpg"), F.lit(150), F.lit(225)),
        step(3, "resize", full, image("md", "jpg"), F.lit(400), F.lit(600)),
        step(4, "optimize", full, full, none, none),
    )
    return (per_page.select("repo_id", F.col("p.page").alias("page"), F.explode(steps).alias("s"))
            .select("repo_id", "page", F.col("s.step").cast("int").alias("step"),
                    F.col("s.action").alias("action"), F.col("s.source").alias("source"),
                    F.col("s.destination").alias("destination"),
                    F.col("s.width").cast("int").alias("width"),
                    F.col("s.height").cast("int").alias("height")))


# ---------------------------------------------------------------- results stated in SQL

MEDIA_MANIFEST_SQL = f"""
WITH cand AS ({catalog.SCREENSHOT_CANDIDATES_SQL}),
proj AS (SELECT p.repo_id, p.name, p.homepage, substr(md5(p.name), 1, 12) AS h
         FROM cand c JOIN repos p USING (repo_id)),
pages AS (
  SELECT name, nullif(regexp_extract(html,
           'href="(/[^/]+/[^/]+/blob/[^/]+/(?:[^/]+/)?(?i:readme)(?:\\.[^"]*)?)"', 1), '') AS readme_path,
         row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, html DESC) AS pos
  FROM repo_pages WHERE name IN (SELECT name FROM proj)),
urls AS (
  SELECT repo_id, h, 'hp' AS page, homepage AS url FROM proj WHERE homepage <> ''
  UNION ALL
  SELECT p.repo_id, p.h, 'readme',
         coalesce('https://github.com' || g.readme_path, 'https://github.com/' || p.name)
  FROM proj p LEFT JOIN pages g ON g.name = p.name AND g.pos = 1),
steps(step, action, folder, ext, width, height) AS (VALUES
  (1, 'capture', NULL, NULL, NULL, NULL), (2, 'resize', 'ts', 'jpg', 150, 225),
  (3, 'resize', 'md', 'jpg', 400, 600), (4, 'optimize', NULL, NULL, NULL, NULL))
SELECT u.repo_id, u.page, s.step, s.action,
       CASE WHEN s.step = 1 THEN u.url ELSE 'static/github/fs/' || u.h || '.' || u.page || '.png' END
         AS source,
       CASE WHEN s.folder IS NULL THEN 'static/github/fs/' || u.h || '.' || u.page || '.png'
            ELSE 'static/github/' || s.folder || '/' || u.h || '.' || u.page || '.' || s.ext END
         AS destination,
       CAST(s.width AS INTEGER) AS width, CAST(s.height AS INTEGER) AS height
FROM urls u CROSS JOIN steps s"""

LIST_IMAGE_FILES_SQL = """
SELECT path, CAST(octet_length(image.data) AS BIGINT) AS num_bytes FROM screenshots
WHERE contains(path, '.hp.') AND octet_length(image.data) >= 1"""
