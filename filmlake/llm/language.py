"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference sample. Fewer
phrases mean a lower cross-entropy for the text under that language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col, pack_rows, text_or_empty, unpack_rows
from filmlake.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Texts are parsed in full, vectorised across blocks of this many bytes. Each block starts a new phrase.
BLOCK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_PADDING = b"\0"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_STRIPPED_BYTES = bytes(
    byte
    for byte in range(128)
    if not bytes([byte]).isalpha() and not bytes([byte]).isspace()
)
# Cost of encoding a phrase's length (or a literal byte missing from the sample), in addition to its sample offset.
_PHRASE_LENGTH_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier that stores one normalised reference sample per language."""

    samples: dict[str, bytes]

    def identify(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, relative to other languages.

        Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with
        score 0, as does every text if the model has no languages. Rows are classified independently, without a shuffle.
        """
        text = text_or_empty(text_col)
        if not self.samples:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        predictions = pack_rows(
            docs, guess=self._guess(text), has_letter=text.rlike(_LETTER_PATTERN)
        )
        return unpack_rows(
            predictions,
            lang_pred=F.when(F.col("has_letter"), F.col("guess.language")).otherwise(
                UNDETERMINED
            ),
            score=F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0),
        )

    def _guess(self, text: Column) -> Column:
        languages, samples = zip(*sorted(self.samples.items()))
        bits_per_phrase = (
            np.log2([len(sample) + 1 for sample in samples]) + _PHRASE_LENGTH_BITS
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            counts = count_phrases(
                [normalise(value.as_py()) for value in texts], samples
            )
            # Larger samples yield longer matches for any text; a higher cost per phrase corrects this bias.
            costs = counts * (bits_per_phrase / bits_per_phrase.max())
            score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
            predicted_languages = pa.array(languages).take(costs.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_languages, pa.array(score)], ["language", "score"]
            )

        return F.arrow_udf(predict_batch, "language string, score double")(text)


def fit_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 160,
    excerpt_chars: int = 512,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    The training sample is bounded: ``rows_per_language`` pseudo-random rows per language contribute
    ``excerpt_chars`` characters each, from a pseudo-random offset. Excerpts are deduplicated. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    text = quoted_col(text_col)
    id_hash = F.xxhash64(quoted_col(id_col))
    start = (
        F.pmod(id_hash, F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    labelled = docs.filter(
        quoted_col(lang_col).isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        quoted_col(lang_col).alias("language"),
        id_hash.alias("draw"),
        F.substring(text, start, excerpt_chars).alias("excerpt"),
    )
    sampled = top_per_group(
        labelled, "language", ["draw", "excerpt"], rows_per_language
    )
    excerpts = sampled.groupBy("language").agg(F.array_sort(F.collect_set("excerpt")))
    languages = excerpts.orderBy("language").limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    return LanguageModel(
        {language: normalise(" ".join(texts)) for language, texts in languages}
    )


def normalise(text: str) -> bytes:
    """Encode text as lower-case UTF-8, padded with a space on each side and stripped of ASCII digits and punctuation."""
    return f" {text.lower()} ".encode().translate(_WHITESPACE_TO_SPACE, _STRIPPED_BYTES)


def count_phrases(texts: list[bytes], samples: tuple[bytes, ...]) -> np.ndarray:
    """Count the longest-match phrases needed to parse each normalised text (row) against each sample (column)."""
    n_blocks = [-(-len(text) // BLOCK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * BLOCK_BYTES, _PADDING) for text, n in zip(texts, n_blocks)
    )
    bytes_by_offset = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
    block_to_text = np.repeat(np.arange(len(texts)), n_blocks)

    counts = []
    # Build one automaton at a time so memory does not grow with the number of languages.
    for sample in samples:
        symbols, transitions = _build_transition_table(sample)
        states, n_phrases = np.zeros((2, len(block_to_text)), np.int32)
        for current_bytes in bytes_by_offset:
            entries = transitions.take(states + symbols.take(current_bytes))
            n_phrases += entries & 1
            states = entries >> 1
        counts.append(np.bincount(block_to_text, n_phrases, len(texts)))
    return np.column_stack(counts)


def _build_transition_table(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-symbol lookup and the sample's suffix automaton as a flattened table with one row per state.

    Each entry is twice the offset of the next state's row, plus 1 if the symbol starts a new phrase. A phrase starts
    in the initial state and wherever the automaton has no transition; the symbol is then read from the initial state.
    """
    alphabet = sorted(set(sample))
    unknown_symbol = len(alphabet)
    padding_symbol = len(alphabet) + 1
    n_symbols = len(alphabet) + 2
    symbols = np.full(256, unknown_symbol, np.int32)
    symbols[alphabet] = np.arange(len(alphabet))
    symbols[ord(_PADDING)] = padding_symbol

    targets = np.array(
        _build_suffix_automaton(symbols[list(sample)].tolist(), n_symbols), np.int32
    ) * (2 * n_symbols)
    transitions = np.where(targets > 0, targets, targets[0] + 1)
    transitions[0] |= 1
    transitions[:, padding_symbol] = 0
    return symbols, transitions.ravel()


def _build_suffix_automaton(symbols: list[int], n_symbols: int) -> list[list[int]]:
    """Return the transitions of the suffix automaton for ``symbols`` (Blumer et al., 1985); 0 means no transition."""
    transitions = [[0] * n_symbols]
    suffix_link = [-1]
    max_length = [0]
    last = 0

    def add_state(row: list[int], link: int, length: int) -> int:
        transitions.append(row)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state([0] * n_symbols, 0, max_length[last] + 1)
        while state >= 0 and not transitions[state][symbol]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = add_state(
                transitions[target].copy(), suffix_link[target], max_length[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions
