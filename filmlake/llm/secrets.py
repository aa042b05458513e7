"""Secret detection, using known credential patterns and the Shannon entropy of key-like strings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.columns import bind, text_or_empty
from filmlake.llm.spans import find_match_spans


@dataclass(frozen=True)
class SecretRule:
    """A known secret format: a match of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode keys, with its entropy threshold.

    A string in this alphabet is a secret if it contains a match of ``mixture``, which rules out plain words and
    numbers, and some ``window`` consecutive characters have an entropy of at least ``min_bits`` per character.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    mixture: str = "[0-9][A-Za-z]"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Narrower alphabets come first: a string belongs to the first class that contains all of its characters.
CHARACTER_CLASSES = (
    CharacterClass("hex", digits + "abcdefABCDEF", 24, 3.1),
    CharacterClass("base32", ascii_uppercase + "234567", 24, 3.7),
    CharacterClass(
        "base64", ascii_uppercase + ascii_lowercase + digits + "+/_-", 24, 4.0
    ),
)

# High-entropy strings that are not secrets: UUIDs, integrity digests, placeholders and sequential characters.
ALLOW_LIST = (
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "^sha(1|256|384|512)-",
    "(?i)example|placeholder|changeme|x{6}",
    "(?i)abcdefgh|01234567",
)

_NULL_ENTROPY = "CAST(NULL AS DOUBLE)"


def find_secrets(
    docs: DataFrame,
    *,
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``entropy`` of each detected secret.

    Rules report their leftmost non-overlapping matches, with a null entropy. In addition, every long run of key
    characters is a candidate, and is reported as ``entropy_<class>`` if it meets its class's criteria and matches
    no allow-list pattern. Spans are sorted by start offset, then by rule order with entropy findings last, and
    may overlap. Null and empty texts have no spans. Rows are scanned independently, without a shuffle.
    Use :func:`filmlake.llm.spans.redact_spans` to redact the findings.
    """
    text = text_or_empty(text_col)
    span_arrays = [_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    if classes:
        span_arrays.append(_entropy_spans(text, classes, allow_list, len(rules)))
    fields = ("kind", "start", "end", "entropy")
    sorted_spans = F.sort_array(F.concat(*span_arrays))
    return docs.withColumn(
        "spans",
        F.transform(
            sorted_spans, lambda span: F.struct(*(span[x].alias(x) for x in fields))
        ),
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy in bits per character, or null for values shorter than ``window``.

    With character counts c, a window's entropy is log2(window) - sum(c log2 c) / window. At each step, one
    character enters and one leaves, so only two counts and their terms of the sum change.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    # Element c is the increase in the sum when a count goes from c to c + 1.
    deltas = F.lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            incoming = F.get(symbols, index)
            outgoing = F.get(symbols, index - window)
            counts = state["counts"]
            outgoing_delta = F.coalesce(
                F.get(deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
            )
            total = (
                state["total"] + F.get(deltas, F.get(counts, incoming)) - outgoing_delta
            )
            next_counts = bind(
                _update_counts(counts, incoming, 1),
                lambda updated: F.coalesce(
                    _update_counts(updated, outgoing, -1), updated
                ),
            )
            next_state = make_state(
                next_counts,
                total,
                F.least(state["lowest"], F.when(index >= window - 1, total)),
            )
            return F.when(incoming == outgoing, state).otherwise(next_state)

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.expr(_NULL_ENTROPY)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(value, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return math.log2(window) - bind(symbols, compute_min_total) / window


def _update_counts(counts: Column, symbol: Column, delta: int) -> Column:
    """Return the counts with ``delta`` added to one symbol's count, or null if the symbol is null."""
    updated_count = F.array(F.get(counts, symbol) + delta)
    return F.concat(
        F.slice(counts, 1, symbol),
        updated_count,
        F.slice(counts, symbol + 2, F.size(counts)),
    )


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(find_match_spans(text, rule.pattern), is_long_enough)
    return F.transform(
        matches,
        lambda match: _span_struct(match, rank, rule.kind, F.expr(_NULL_ENTROPY)),
    )


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rank: int,
) -> Column:
    def build_span_if_secret(match: Column, char_class: CharacterClass) -> Column:
        entropy = F.when(
            match["value"].rlike(char_class.mixture),
            max_window_entropy(match["value"], char_class.alphabet, char_class.window),
        )
        span = _span_struct(
            match, rank, f"entropy_{char_class.name}", F.round(entropy, 6)
        )
        return bind(
            span,
            lambda scored_span: F.when(
                scored_span["entropy"] >= char_class.min_bits, scored_span
            ),
        )

    def classify_match(match: Column) -> Column:
        result = F.when(F.lit(False), None)
        for pattern in allow_list:
            result = result.when(match["value"].rlike(pattern), None)
        for char_class in classes:
            result = result.when(
                match["value"].rlike(f"^{_alphabet_pattern(char_class.alphabet)}++$"),
                build_span_if_secret(match, char_class),
            )
        return result

    candidate_pattern = (
        _alphabet_pattern("".join(char_class.alphabet for char_class in classes))
        + f"{{{min(char_class.window for char_class in classes)},}}"
    )
    return F.array_compact(
        F.transform(find_match_spans(text, candidate_pattern), classify_match)
    )


def _span_struct(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    """Build a span struct whose field order defines the sort order of findings."""
    fields = {
        "start": match["start"],
        "rank": F.lit(rank),
        "kind": F.lit(kind),
        "end": match["end"],
    }
    return F.struct(
        *(value.alias(name) for name, value in fields.items()), entropy.alias("entropy")
    )


def _alphabet_pattern(alphabet: str) -> str:
    return (
        "["
        + "".join(
            char if char.isalnum() else f"\\{char}" for char in sorted(set(alphabet))
        )
        + "]"
    )
