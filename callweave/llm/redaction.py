"""Redaction of detected spans from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from callweave.llm.columns import let

# A fixed-width encoding allows slicing by byte offset instead of scanning the text to count code points.
_FIXED_WIDTH, _BYTES_PER_CODE_POINT = "UTF-32", 4


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace each range of text covered by ``spans`` with ``replacement``.

    Spans may be in any order; overlapping or adjacent spans are merged. Text with no spans is returned
    unchanged, even if null.
    """

    def replace_spans(parts: Column) -> Column:
        # With starts and ends sorted independently, unredacted text lies between an end and the next start.
        def extract_gap(end: Column, i: Column) -> Column:
            length = coalesce(get(parts.starts, i), F.length(text)) - end
            byte_offset, n_bytes = (
                (value * _BYTES_PER_CODE_POINT).cast("int") for value in (end, length)
            )
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
            segment = concat(
                encode(lit("\ufeff"), _FIXED_WIDTH),
                substring(parts.encoded, byte_offset + 1, n_bytes),
            )
            return when(
                (length > 0) | (i == 0) | (i == size(parts.starts)),
                decode(segment, _FIXED_WIDTH),
            )

        return array_join(transform(parts.ends, extract_gap), replacement)

    prepared = struct(
        encode(text, _FIXED_WIDTH).alias("encoded"),
        sort_array(spans["start"]).alias("starts"),
        concat(array(lit(0)), sort_array(spans["end"])).alias("ends"),
    )
    return when(size(spans) > 0, let(prepared, replace_spans)).otherwise(text)
