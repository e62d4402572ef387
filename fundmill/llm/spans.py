"""Find and replace text spans. Offsets are zero-based code point positions, and `end` is exclusive."""

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fundmill.llm.frames import apply_text_udf
from fundmill.tasks import arrow_schema


def search_texts(search: Callable[[str], Any], result_type: str, hint: str) -> Column:
    """Apply `search` to each text, using the RE2 pattern `hint` as a prefilter.

    Texts that do not match `hint` are not decoded and get the result of `search("")`.
    """
    arrow_type = arrow_schema(f"result {result_type}").field(0).type

    def search_batch(texts: pa.Array) -> pa.Array:
        results = [search("")] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, hint)).tolist():
            results[row] = search(texts[row].as_py())
        return pa.array(results, arrow_type)

    return apply_text_udf(search_batch, result_type)


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str | None:
    """Replace each `(start, end, marker)` span with its marker. Return None if there are no spans.

    Overlapping spans are merged and use the first span's marker.
    """
    parts, cursor = [], 0
    for start, end, marker in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += text[cursor:start], marker
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
