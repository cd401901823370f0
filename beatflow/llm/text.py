"""Small helpers for operators that read document texts inside Spark tasks.

Texts travel to Python as Arrow arrays. ``slices`` cuts each array into parts
of bounded size, so one part's working memory does not depend on how many long
documents share an Arrow batch. A text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list]:
    """The values of ``texts`` as Python lists of about ``limit`` bytes each
    (one value at least)."""
    part, held = [], 0
    for value in texts:
        part.append(value.as_py())
        held += len(part[-1] or b"")
        if held >= limit:
            yield part
            part, held = [], 0
    if part:
        yield part


def words(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab, newline, vertical tab, form feed and
    carriage return; ``bytes.split`` breaks at exactly these."""
    return text.split()
