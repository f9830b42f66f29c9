"""Utilities for merging, measuring and removing byte spans of texts."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.llm.batches import as_bytes, map_column

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_spans(
    text: Column | str, spans: Column, whole_characters: bool = False
) -> Column:
    """Remove spans from a text and return a struct of the ``kept`` bytes and the merged ``removed`` spans.

    ``spans`` holds ``start`` and ``end`` offsets into the UTF-8 bytes, in any order; null removes nothing. With
    ``whole_characters``, spans are expanded to character boundaries so that ``kept`` is valid UTF-8.
    """

    def remove_from_batch(rows: pa.StructArray) -> list[tuple]:
        texts = as_bytes(rows.field("text"))
        span_lists = rows.field("spans").to_pylist()
        return [
            _remove_spans_from_bytes(data, row_spans or (), whole_characters)
            for data, row_spans in zip(texts, span_lists)
        ]

    text_and_spans = F.named_struct(F.lit("text"), text, F.lit("spans"), spans)
    return map_column(
        remove_from_batch,
        text_and_spans,
        f"struct<kept: binary, removed: {SPANS_TYPE}>",
    )


def count_covered_bytes(spans: Column) -> Column:
    """Count the bytes covered by the union of the spans, which may overlap. Return 0 for null."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["end"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("end"))

    initial = F.expr("named_struct('total', 0L, 'end', 0L)")
    return F.zeroifnull(F.aggregate(F.sort_array(spans), initial, add_span)["total"])


def _remove_spans_from_bytes(
    text: bytes, spans: Iterable[dict], whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    def align_offset(offset: int, step: int) -> int:
        while (
            whole_characters and 0 < offset < len(text) and text[offset] & 0xC0 == 0x80
        ):
            offset += step
        return offset

    removed = merge_spans(
        (align_offset(span["start"], -1), align_offset(span["end"], 1))
        for span in spans
    )
    boundaries = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        ),
        removed,
    )
