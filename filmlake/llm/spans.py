"""Text spans: arrays of ``kind``, ``start`` and ``end``, with 0-based, end-exclusive code point offsets."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.llm.columns import bind

_NUMBERS_PER_BLOCK = 256
_CHARS_PER_BLOCK = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as ``value``, ``start`` and ``end``.

    Spark returns the matches and the gaps between them, so offsets are the cumulative sum of their lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. A null text stays null.

    Spans must be sorted by start offset. Overlapping spans are merged and take the kind of the first.
    """

    def apply_redactions(inputs: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(inputs["reached"], index - 1), F.lit(0))
            gap = _substring_from_blocks(inputs["blocks"], prev_end, span["start"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substr(text, F.element_at(inputs["reached"], -1) + 1)
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_segment), ""), suffix
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHARS_PER_BLOCK}}}"), 0)
    inputs = F.struct(
        spans.alias("spans"),
        _prefix_scan(spans["end"], F.greatest).alias("reached"),
        blocks.alias("blocks"),
    )
    return F.when(F.size(spans) > 0, bind(inputs, apply_redactions)).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a text split into blocks. On the full text, Spark would scan from the start."""
    block_indices = F.sequence(
        *((offset / _CHARS_PER_BLOCK).cast("int") for offset in (start, end))
    )
    block_text = F.array_join(
        F.transform(block_indices, lambda index: F.get(blocks, index)), ""
    )
    return F.substring(block_text, start % _CHARS_PER_BLOCK + 1, end - start)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return running sums or maxima, starting from 0. Appending copies an array, so scan within blocks, then across."""

    def scan_block(initial: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_NUMBERS_PER_BLOCK))
        return F.transform(
            starts, lambda start: F.slice(values, start, _NUMBERS_PER_BLOCK)
        )

    def scan_across_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        prefixes = F.slice(scan_block(F.lit(0), block_totals), 1, F.size(blocks))
        block_scans = F.zip_with(
            prefixes,
            blocks,
            lambda prefix, block: F.slice(scan_block(prefix, block), 2, F.size(block)),
        )
        return F.flatten(block_scans)

    return bind(bind(numbers, split_into_blocks), scan_across_blocks)
