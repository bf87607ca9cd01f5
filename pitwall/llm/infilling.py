"""Fill-in-middle training texts, made by moving compressed pieces of documents.

A text is stored as a series of independent zstandard frames, each with the number of
units up to its end. A unit is a run of ASCII letters or any other single character.
To cut a text after some unit, only the frame that holds the cut is decompressed; all
other frames move to their new place as they are. The result is again a series of
frames, which any zstandard reader decompresses to the rearranged text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns

#: Characters in a frame. A unit that is longer gets a frame of its own.
FRAME_CHARS = 16_384
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
#: The order of the pieces in each form but plain.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


def compress_texts(df: DataFrame, text: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``df`` with its text replaced by ``frames``, an array of compressed pieces.

    Each frame has ``units`` and ``chars``, the numbers of units and characters up to its
    end, and ``data``. ``marked`` tells whether the text holds one of the marks. A null
    text counts as empty; an empty text has no frames. A text is held whole in one task.
    """
    def compute(part: pa.RecordBatch) -> list:
        pack = zstandard.ZstdCompressor().compress
        found = [[], []]
        for value in part.column("frames").to_pylist():
            value, frames, start, units = value or "", [], 0, 0
            while start < len(value):
                end = min(start + frame_chars, len(value))
                end = UNIT.match(value, end - 1).end()  # where the last unit ends
                piece = value[start:end]
                units += count_units(piece)
                frames.append({"units": units, "chars": end, "data": pack(piece.encode())})
                start = end
            found[0].append(frames)
            found[1].append(any(mark in value for mark in MARKS.values()))
        return found

    renamed = df.drop("frames", "marked").withColumnRenamed(text, "frames")
    return append_columns(renamed, "frames array<struct<units long, chars long, data binary>>, "
                                   "marked boolean", compute)


def count_units(text: str) -> int:
    """How many units a text has."""
    return len(UNIT.findall(text))


def _cut(frames: list[dict], units: int) -> tuple[list[dict], list[dict]]:
    """The frames before and after the end of unit number ``units``."""
    at = bisect_left(frames, units, key=lambda frame: frame["units"])
    if not units or frames[at]["units"] == units:
        return frames[:at + bool(units)], frames[at + bool(units):]
    before = frames[at - 1] if at else {"units": 0, "chars": 0}
    piece = _read(frames[at]["data"]).decode()
    last = next(islice(UNIT.finditer(piece), units - before["units"] - 1, None))
    pack = zstandard.ZstdCompressor().compress
    left = {"units": units, "chars": before["chars"] + last.end(),
            "data": pack(piece[:last.end()].encode())}
    right = frames[at] | {"data": pack(piece[last.end():].encode())}
    return frames[:at] + [left], [right, *frames[at + 1:]]


def _read(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def fill_in_middle(stored: DataFrame, doc_id: str = "doc_id", seed: int = 1,
                   percent: int = 90, percent_spm: int = 20) -> DataFrame:
    """Rearrange texts of :func:`compress_texts`, so that a model learns to fill gaps.

    Two cuts part a text into prefix, middle and suffix. ``percent`` of the texts are
    rearranged: ``percent_spm`` of them to suffix, prefix and middle, the others to prefix,
    suffix and middle, each piece behind its mark. The rest is ``plain``, as are empty
    texts and those that hold a mark. Cuts and form follow from the seed and the id, so
    rows that repeat an id are cut alike; a null id counts as an empty one.

    ``frames`` becomes an array of binaries: joined, they are one zstandard stream of the
    new text. Added are ``n_units``, ``form``, and ``prefix_chars`` and ``middle_chars``,
    which are null for plain texts. All other columns stay.
    """
    marks = {name: zstandard.ZstdCompressor().compress(mark.encode())
             for name, mark in MARKS.items()}

    def rearrange(frames: list[dict], marked: bool, digest: str) -> tuple:
        n = frames[-1]["units"] if frames else 0
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        if not n or marked or draws[2] % 100 >= percent:
            return [frame["data"] for frame in frames], n, "plain", None, None
        form = "spm" if draws[3] % 100 < percent_spm else "psm"
        first, second = sorted(draw % (n + 1) for draw in draws[:2])
        head, suffix = _cut(frames, second)
        prefix, middle = _cut(head, first)
        pieces = {"prefix": prefix, "middle": middle, "suffix": suffix}
        moved = [data for name in FORMS[form]
                 for data in (marks[name], *(frame["data"] for frame in pieces[name]))]
        chars = prefix[-1]["chars"] if prefix else 0
        return moved, n, form, chars, (middle[-1]["chars"] - chars if middle else 0)

    def compute(part: pa.RecordBatch) -> list:
        rows = [rearrange(*row) for row in zip(*(part.column(name).to_pylist() for name in (
            "frames", "marked", "form")))]
        return [list(column) for column in zip(*rows)] or [[]] * 5

    # The column of draws is replaced by the form.
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"),
                                                          F.lit(""))), 256)
    return append_columns(stored.withColumn("form", draws),
                          "frames array<binary>, n_units long, form string, "
                          "prefix_chars long, middle_chars long", compute).drop("marked")


def read_text(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The rearranged text in UTF-8, one frame after the other."""
    return map(_read, frames)


def restore_text(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text in UTF-8, one frame after the other."""
    if form == "plain":
        return read_text(frames)
    marks = {mark.encode(): name for name, mark in MARKS.items()}
    pieces, name = {}, None
    for frame in frames:
        # No text that is rearranged holds a mark, so such a frame is one.
        short = zstandard.frame_content_size(frame) == len(MARKS["prefix"])
        if short and (mark := marks.get(_read(frame))):
            name = mark
            pieces[name] = []
        else:
            pieces[name].append(frame)
    return read_text(pieces["prefix"] + pieces["middle"] + pieces["suffix"])
