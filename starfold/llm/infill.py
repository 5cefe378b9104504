"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix. Each part gets a sentinel in front, and
the parts change places within one buffer: reversing two neighbouring blocks each on its own
and then both together exchanges them. The same exchanges undone give the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
REARRANGED_PERCENT = 90  # of all texts
SUFFIX_FIRST_PERCENT = 20  # of the rearranged texts
_ROWS = 500  # rows converted at a time
_LETTER = np.zeros(256, bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def _unit_starts(text: np.ndarray) -> np.ndarray:
    """Where units start in UTF-8 bytes: a run of ASCII letters, or any other single character."""
    letter = _LETTER[text]
    inside = letter & np.concatenate([[False], letter[:-1]]) if len(text) else letter
    return np.flatnonzero(~inside & ((text & 0xC0) != 0x80))


def _chars(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _exchange(buffer: np.ndarray, start: int, middle: int, end: int) -> None:
    """Let the blocks start..middle and middle..end change places by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """``text`` cut at two byte positions, its middle part moved to the end."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    view, one = np.frombuffer(buffer, np.uint8), len(PREFIX)
    middle, suffix, end = first + one, second + 2 * one, len(buffer)
    _exchange(view, middle, suffix, end)
    if suffix_first:
        _exchange(view, 0, middle, middle + end - suffix)
    return view.tobytes()


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given; ``form`` is plain, psm or spm."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    view, one, end = np.frombuffer(buffer, np.uint8), len(PREFIX), len(buffer)
    moved = output.index(MIDDLE)
    if form == "spm":
        prefix = output.index(PREFIX)
        _exchange(view, 0, prefix, moved)
        suffix = moved - prefix
    else:
        suffix = output.index(SUFFIX)
    _exchange(view, suffix, moved, end)
    del view  # a bytearray can't shrink while a view of it exists
    for at in (suffix + end - moved, suffix, 0):
        del buffer[at:at + one]
    return bytes(buffer)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _formatted(doc_id: int | None, text: bytes, seed: int) -> tuple:
    data = np.frombuffer(text, np.uint8)
    starts = np.append(_unit_starts(data), len(data))
    n = len(starts) - 1
    one, two, chosen, order = _draws(doc_id, seed)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= REARRANGED_PERCENT:
        return doc_id, n, "plain", None, None, text
    first, second = (int(starts[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
    return (doc_id, n, "spm" if suffix_first else "psm", _chars(data[:first]), _chars(data[first:second]),
            rearrange(text, first, second, suffix_first))


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange whole texts at repeatable random cuts.

    Returns doc_id, n (units in the text), form, prefix_chars, middle_chars and ``output``. Form
    psm is prefix, suffix, middle; spm starts with the suffix; plain texts stay as they are.
    Cuts and form depend on ``seed`` and doc_id alone, so repeated rows give repeated results. A null
    text counts as empty and an empty text is plain, as is one that holds a sentinel itself. A null
    doc_id is kept and draws like an id of its own. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows = [_formatted(i, t.as_py(), seed) for i, t in zip(part.column(0).to_pylist(), part.column(1))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    texts = documents.select(F.col("doc_id").cast("long"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                 "output binary").withColumn("output", F.col("output").cast("string"))


def with_restored(formatted: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, rebuilt from the columns output and form alone."""
    fields = formatted.select("*", F.lit("").alias("restored")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                outputs = part.column(part.schema.get_field_index("output")).cast(pa.binary())
                forms = part.column(part.schema.get_field_index("form")).to_pylist()
                texts = pa.array([restore(o.as_py(), f) for o, f in zip(outputs, forms)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())],
                                                 [*part.schema.names, "restored"])

    return formatted.mapInArrow(run, fields)


def documents_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of its rearranged and its restored text."""
    formatted = with_restored(fill_in_middle(read_table(spark, tables_dir, "documents")))
    return formatted.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                            F.sha2("output", 256).alias("output_sha256"),
                            F.sha2("restored", 256).alias("restored_sha256"))


DOCUMENTS_FOR_INFILLING_SQL = """
WITH h AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
         sha256('1:' || doc_id) AS d FROM documents),
draws AS (
  SELECT doc_id, text, units, len(units) AS n,
         ('0x' || d[1:8])::BIGINT % (len(units) + 1) AS a, ('0x' || d[9:16])::BIGINT % (len(units) + 1) AS b,
         ('0x' || d[17:24])::BIGINT % 100 AS chosen, ('0x' || d[25:32])::BIGINT % 100 AS ordering FROM h),
parts AS (
  SELECT doc_id, text, n,
         CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                   OR chosen >= 90 THEN 'plain' WHEN ordering < 20 THEN 'spm' ELSE 'psm' END AS form,
         array_to_string(units[1:least(a, b)], '') AS prefix,
         array_to_string(units[least(a, b) + 1:greatest(a, b)], '') AS middle,
         array_to_string(units[greatest(a, b) + 1:n], '') AS suffix FROM draws)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
              ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts"""
