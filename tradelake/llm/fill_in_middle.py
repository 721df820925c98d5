"""Rearranging texts so that a model learns to fill in their middle.

Two cuts divide a text into prefix, middle and suffix, which then stand in
another order behind markers.  All texts of a block are moved at once: the cuts
give a difference array, its running sum tells how far each byte moves, and the
bytes are scattered to their places.  Restoring gathers them back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import Words, blocks

#: Every marker is "<", its letter, ">".
PREFIX, SUFFIX, MIDDLE = ord("P"), ord("S"), ord("M")
#: Of 100 texts, so many stay as they are; of 100 others, so many begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
FORMS = np.array(["plain", "psm", "spm"])
#: Parts (0 prefix, 1 middle, 2 suffix) and markers in the order of each form but the first.
ORDER = {1: ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), 2: ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def markers(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where markers begin in the texts that lie back to back in ``data``."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], (PREFIX, SUFFIX, MIDDLE)))
    return at[at + 3 <= bounds[np.searchsorted(bounds, at, "right")]]


def places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes belongs, if the bytes from ``starts[i]`` on lie together from ``targets[i]`` on.

    ``starts`` ascend; of equal ones the last counts.
    """
    kind = np.int32 if max(size, targets.max(initial=0)) < 1 << 30 else np.int64
    change = np.zeros(size + 1, kind)
    np.add.at(change, starts, np.diff(targets - starts, prepend=0).astype(kind))
    change[:-1] += 1  # the next byte's place
    return np.cumsum(change[:-1], dtype=kind) - 1


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts that lie back to back in ``data``."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def rearrange(texts: Words, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, forms, cuts (in code points) and the output's bytes and bounds.

    ``draws`` are four numbers a text: two for the cuts, one each for whether
    and how it is rearranged.
    """
    data, bounds = texts.data, texts.bounds
    chars = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of code points
    first = np.searchsorted(chars, bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    form = np.where(draws[:, 2] % 100 >= 100 - PLAIN, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))
    form[n == 0] = 0
    form[np.searchsorted(bounds, markers(data, bounds), "right") - 1] = 0
    chars = np.append(chars, len(data))
    edges = np.column_stack([bounds[:-1], chars[first[:-1, None] + cuts], bounds[1:]])
    sizes, out = np.diff(edges), np.concatenate([[0], np.cumsum(np.diff(bounds) + 9 * (form > 0))])
    targets = edges[:, :3] - edges[:, :1] + out[:-1, None]
    result = np.empty(out[-1], np.uint8)
    for kind, order in ORDER.items():
        chosen = np.flatnonzero(form == kind)
        at = out[chosen]
        for part, letter in order:
            result[at], result[at + 1], result[at + 2] = ord("<"), letter, ord(">")
            targets[chosen, part] = at + 3
            at = at + 3 + sizes[chosen, part]
    result[places(edges[:, :3].ravel(), targets.ravel(), len(data))] = data
    return n, form, cuts, result, out


def gather(outputs: Words, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts' bytes and bounds, read from what ``rearrange`` made of them."""
    data, bounds = outputs.data, outputs.bounds
    size = np.diff(bounds) - 9 * (form > 0)
    out = np.concatenate([[0], np.cumsum(size)])
    starts, sources = np.repeat(out[:-1, None], 3, 1), np.repeat(bounds[:-1, None], 3, 1)
    found = markers(data, bounds)
    found = found[form[np.searchsorted(bounds, found, "right") - 1] > 0].reshape(-1, 3)
    of = np.searchsorted(bounds, found[:, 0], "right") - 1
    lengths = np.diff(np.column_stack([found, bounds[of + 1]])) - 3
    for kind, order in ORDER.items():
        here = form[of] == kind
        part = np.argsort([p for p, _ in order])  # where prefix, middle and suffix stand
        sources[of[here]] = found[here][:, part] + 3
        starts[of[here], 1:] += np.cumsum(lengths[here][:, part[:2]], axis=1)
    return data[places(starts.ravel(), sources.ravel(), int(out[-1]))], out


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every whole text with its middle moved to the end.

    ``n`` counts the text's code points; ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain`` for a text left as it is:
    a tenth of them, empty ones and those that hold a marker.  The cuts follow
    from ``seed`` and ``doc_id``, so rows that repeat an id have the same draws.
    A NULL text counts as empty, a NULL id as 0; an empty table gives no rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(0)).cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            n, form, cuts, data, bounds = rearrange(texts, np.column_stack([rows.column(f"draw{i}") for i in range(4)]))
            plain = form == 0
            columns = [rows.column("doc_id"), pa.array(n), pa.array(FORMS[form]), pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain)]
            yield pa.RecordBatch.from_arrays([*columns, strings(data, bounds)], [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(run, SCHEMA)


def restore(rearranged: DataFrame) -> DataFrame:
    """The columns of ``fill_in_middle`` and ``restored``, the text as it was, from ``output`` and ``form`` alone."""
    schema = SCHEMA + ", restored string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, outputs in blocks(batches, "output"):
            form = np.argmax(rows.column("form").to_numpy(zero_copy_only=False)[:, None] == FORMS, axis=1)
            yield pa.RecordBatch.from_arrays([*rows.columns, strings(*gather(outputs, form))], [c.split()[0] for c in schema.split(", ")])

    return rearranged.mapInArrow(run, schema)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its output and of the text restored from that."""
    found = restore(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
