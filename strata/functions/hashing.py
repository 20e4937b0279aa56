"""Change-detection hashes of row contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(
    parts: Sequence[Column | str],
    algorithm: str = "sha256",
    separator: str = "|",
    null_as: str = "",
    encoding: str = "utf-8",
) -> Column:
    """Lower-case hex hash of the parts joined by ``separator``; a NULL part counts as ``null_as``.

    ``algorithm`` is 'sha256' or 'md5'.  ``encoding`` 'utf-16le' hashes the UTF-16 bytes of the text
    instead of UTF-8.  A separator inside a value can make two different rows hash alike.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(null_as)) for p in parts]
    text = F.concat_ws(separator, *cols)
    data = text if encoding.lower() in ("utf-8", "utf8") else F.encode(text, encoding.upper())
    if algorithm == "sha256":
        return F.sha2(data, 256)
    if algorithm == "md5":
        return F.md5(data)
    raise ValueError(f"unknown hash algorithm {algorithm!r}")
