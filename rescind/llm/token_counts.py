"""Token counts of a record's fields and lines, from one encoding of the whole record.

Encoding each part on its own miscounts, since tokens reach across boundaries. Here the
fields are joined by line breaks and encoded once. Every token covers a span of the
record's characters, and these spans are joined with the spans of the lines. A token
that crosses a boundary is given to the line in which it begins or, by choice, ends.

The counts of a record always add up to its number of tokens. Null fields read as
empty; each field has one line at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from rescind.llm.bpe import byte_pair_codec
from rescind.llm.ragged import text_slices

_SECTION = pa.struct(
    [("field", pa.string()), ("line", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int32())]
)
RESULT = "struct<n_tokens long, sections array<struct<field string, line int, start int, end int, n_tokens int>>>"


def count_tokens(vocabulary: str, fields: list[str], crossing: str = "begins") -> Column:
    """Column of ``n_tokens`` and ``sections`` over the string columns ``fields``.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file; special tokens are plain text. ``crossing``
    says whether a token counts where it ``begins`` or ``ends``. Spans are in code points of the joined record.
    """
    if crossing not in ("begins", "ends"):
        raise ValueError("crossing must be 'begins' or 'ends'")
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]
    # How many lines belong to each field.
    breaks = F.array(*(F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) + 1 for t in texts))

    @F.arrow_udf(RESULT)
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = byte_pair_codec(vocabulary, special=False)
        for column, line_counts in batches:
            done = 0
            for records in text_slices(column):
                own = line_counts[done : done + len(records)].to_pylist()
                done += len(records)
                sections, bounds, encoded = {name: [] for name in _SECTION.names}, [0], codec.encode(records)
                for record, ids, counts in zip(records, encoded, own):
                    lines, ends = record.split("\n"), np.cumsum(codec.lengths[ids])
                    # Each line owns the break that follows it.
                    starts = np.cumsum([0, *(len(line.encode()) + 1 for line in lines[:-1])])
                    at = ends - codec.lengths[ids] if crossing == "begins" else ends - 1
                    chars = np.cumsum([0, *(len(line) + 1 for line in lines)])
                    sections["field"] += [name for name, n in zip(fields, counts) for _ in range(n)]
                    sections["line"] += [i for n in counts for i in range(n)]
                    sections["start"] += chars[:-1].tolist()
                    sections["end"] += (chars[1:] - 1).tolist()
                    sections["n_tokens"] += np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(lines)).tolist()
                    bounds.append(len(sections["line"]))
                flat = pa.StructArray.from_arrays([pa.array(sections[f.name], f.type) for f in _SECTION], fields=list(_SECTION))
                yield pa.StructArray.from_arrays(
                    [pa.array([len(ids) for ids in encoded], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)],
                    ["n_tokens", "sections"],
                )

    return counted(F.concat_ws("\n", *texts), breaks)
