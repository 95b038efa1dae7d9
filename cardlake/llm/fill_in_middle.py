"""Rearranging texts so that a model learns to fill in a missing middle.

Texts are stored as seekable frames: every thousand or so units (a word with the blanks
before it) are compressed for themselves, and each frame knows how many units and
characters come before it. A text is then cut anywhere by unpacking only the frame that
holds the cut. All other frames move to their new place as they are.

The result is a list of frames again. Joined, they are one zstandard stream of the
rearranged text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table

FRAME_UNITS = 1024
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
BLANK, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
UNIT = f"(?:{BLANK}*+{WORD}++|{BLANK}++)"
UNITS = re.compile(UNIT)
# Shares, in percent, of texts that are rearranged, and of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
FRAMES = "array<struct<units:long,chars:long,data:binary>>"
ROWS_PER_FRAME = 1000


@cache
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


@cache
def decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def pack(text: str) -> bytes:
    return compressor().compress(text.encode())


def unpack(frame: bytes) -> str:
    return decompressor().decompress(frame).decode()


MARKER_FRAMES = {marker: pack(marker) for marker in MARKERS}


def frame_documents(documents: DataFrame, frame_units: int = FRAME_UNITS) -> DataFrame:
    """doc_id, n (units), plain and frames of every text, for ``fill_in_middle``.

    Each frame holds ``frame_units`` units, the last one the rest, and says how many units
    and characters precede it. ``plain`` is true where a text can't be rearranged, since it is
    null, empty or contains one of the markers. Such texts are framed all the same; null
    and empty ones have no frames. Columns other than doc_id and text are ignored.
    """
    stretch = re.compile(UNIT + "{1,%d}+" % frame_units)

    def frames(text: str) -> tuple[int, list[tuple[int, int, bytes]]]:
        out, units = [], 0
        for match in stretch.finditer(text):
            out.append((units, match.start(), pack(match[0])))
            units += frame_units
        if out:
            units = out[-1][0] + len(UNITS.findall(text, out[-1][1]))
        return units, out

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_FRAME):
                rows = batch.iloc[start:start + ROWS_PER_FRAME]
                out = [(doc_id, *frames(text or ""), not text or any(marker in text for marker in MARKERS))
                       for doc_id, text in zip(rows["doc_id"], rows["text"])]
                yield pd.DataFrame(out, columns=["doc_id", "n", "frames", "plain"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        build, f"doc_id long, n long, frames {FRAMES}, plain boolean")


def choose_form(doc_id: int | None, n: int, plain: bool, seed: int) -> tuple[str, int, int]:
    """(form, units before the middle, units before the suffix), drawn from a hash of the id."""
    draw = hashlib.sha256(f"{seed}:{'' if pd.isna(doc_id) else doc_id}".encode()).hexdigest()
    one, other, form, order = (int(draw[at:at + 8], 16) for at in range(0, 32, 8))
    start, end = sorted((one % (n + 1), other % (n + 1)))
    if plain or form % 100 >= REARRANGED:
        return "plain", 0, 0
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", start, end


class FramedText:
    """One text's frames, which can be cut before any unit."""

    def __init__(self, frames: list[dict], n: int):
        self.frames = frames
        self.n = n
        self.units = [frame["units"] for frame in frames]

    def position(self, unit: int) -> tuple[int, int]:
        """(frame, characters into it) where a unit begins; the frame after the last for the end."""
        if unit == self.n:
            return len(self.frames), 0
        at = bisect_right(self.units, unit) - 1
        ahead = unit - self.units[at]
        skipped = re.match(UNIT + "{%d}+" % ahead, unpack(self.frames[at]["data"])) if ahead else None
        return at, skipped.end() if skipped else 0

    def chars(self, position: tuple[int, int]) -> int:
        """Characters before a position within the text."""
        at, ahead = position
        if at < len(self.frames):
            return self.frames[at]["chars"] + ahead
        last = self.frames[-1]
        return last["chars"] + len(unpack(last["data"]))

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """Frames of the text from ``start`` to ``end``; only those that a cut goes through are packed anew."""
        if start == end:
            return []
        (first, skip), (last, keep) = start, end
        if first == last:
            return [pack(unpack(self.frames[first]["data"])[skip:keep])]
        out = [frame["data"] for frame in self.frames[first:last]]
        if skip:
            out[0] = pack(unpack(out[0])[skip:])
        if keep:
            out.append(pack(unpack(self.frames[last]["data"])[:keep]))
        return out


def fill_in_middle(framed: DataFrame, seed: int = 42) -> DataFrame:
    """Framed documents rearranged: doc_id, n, form, prefix_chars, middle_chars, output.

    A text is cut before two units drawn from ``seed`` and doc_id into prefix, middle and
    suffix. Form ``psm`` puts them out in the order prefix, suffix, middle and ``spm`` as
    suffix, prefix, middle, each behind its marker. Form ``plain`` leaves the text as it
    is, with null lengths. ``output`` lists the frames in their new order.

    Another seed draws other cuts from the same frames. A null doc_id draws as an empty one;
    rows that repeat a doc_id are cut by the same draw.
    """

    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, n, frames, plain in zip(batch["doc_id"], batch["n"], batch["frames"], batch["plain"]):
                form, start, end = choose_form(doc_id, n, plain, seed)
                if form == "plain":
                    out.append((doc_id, n, form, None, None, [frame["data"] for frame in frames]))
                    continue
                text = FramedText(list(frames), n)
                cuts = [(0, 0), text.position(start), text.position(end), (len(frames), 0)]
                parts = {marker: [MARKER_FRAMES[marker], *text.between(*cut)]
                         for marker, cut in zip((PREFIX, MIDDLE, SUFFIX), zip(cuts, cuts[1:]))}
                order = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
                before, until = text.chars(cuts[1]), text.chars(cuts[2])
                out.append((doc_id, n, form, before, until - before, [f for marker in order for f in parts[marker]]))
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pd.DataFrame(out, columns=names).astype(
                {"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return framed.select("doc_id", "n", "frames", "plain").mapInPandas(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def restored_frames(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, in its order, from a rearranged one's."""
    if form == "plain":
        return output
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        # No text that is rearranged contains a marker, so these frames are the markers themselves.
        if frame in MARKER_FRAMES.values():
            current = parts.setdefault(frame, [])
        else:
            current.append(frame)
    return [frame for marker in (PREFIX, MIDDLE, SUFFIX) for frame in parts[MARKER_FRAMES[marker]]]


def text_of(frames: list[bytes]) -> str:
    """The text that frames hold together."""
    return "".join(map(unpack, frames))


def digest(frames: list[bytes]) -> str:
    """SHA-256 of the frames' text, unpacked one after the other."""
    sha = hashlib.sha256()
    for frame in frames:
        sha.update(decompressor().decompress(frame))
    return sha.hexdigest()


def rearranged_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``output`` as text."""

    @F.pandas_udf("string")
    def text(output: pd.Series) -> pd.Series:
        return output.map(text_of)

    return rearranged.withColumn("output", text("output"))


def with_digests(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with output_sha256 and restored_sha256 in place of ``output``."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(output: pd.Series, form: pd.Series) -> pd.DataFrame:
        rows = [(digest(frames), digest(restored_frames(list(frames), kind))) for frames, kind in zip(output, form)]
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    return rearranged.withColumn("_digests", digests("output", "form")).select(
        *[c for c in rearranged.columns if c != "output"], "_digests.*")


def run_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, half of them rearranged, with digests of the output and of the text restored from it."""
    return with_digests(fill_in_middle(frame_documents(read_table(spark, sf_dir, "documents"))))
