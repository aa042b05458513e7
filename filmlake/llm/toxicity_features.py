"""Dense feature extraction for toxicity scoring."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexicon entries are word prefixes of these lengths, so inflections and compounds share an entry.
# Words have a trailing space, which lets an entry match a short word exactly.
STEM_LENGTHS = (3, 4, 5, 6, 7, 9)
# Lexicon weight thresholds. Words at or above each threshold are counted separately.
SEVERITIES = (0.5, 1.0, 1.5, 2.0, 3.0)

FEATURES = (
    "n_words",
    "lexicon_weight_rate",
    *(
        f"lexicon_{measure}_{level}"
        for level in SEVERITIES
        for measure in ("count", "rate")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_rate",
)

# Second-person words in English, German, French and Spanish.
_SECOND_PERSON_WORDS = "you your yours yourself youre u ur du dich dir dein deine tu toi ton vous votre tú usted eres"
_PROXIMITY_WINDOW_WORDS = 4
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
# Map leetspeak characters back to letters and drop any other punctuation inside a word.
_DEOBFUSCATION_TABLE = {
    **dict.fromkeys(map(ord, _PUNCTUATION)),
    **str.maketrans("013457@$!", "oieastasi"),
}
_OBFUSCATION_PATTERN = r"\pL[\d@$!*#._]+\pL|^\d\pL{3}"
_BATCH_BYTES = 4 << 20


def distinct_words(text: Column) -> Column:
    """Return the distinct words of a non-null text, normalised for lexicon lookup."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        text_indices, token_ids, vocabulary = _tokenize(texts)
        words = _normalise_tokens(_strip_punctuation(vocabulary)).dictionary_encode()
        pairs = np.unique((text_indices << 32) + words.indices.to_numpy()[token_ids])
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), words.dictionary.take(pairs & 0xFFFFFFFF)
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in _iter_batches(texts)]
        )

    return F.arrow_udf(process_batch, "array<string>")(text)


def features(
    text: Column, lexicons: list[Mapping[str, float]], lexicon_index: Column
) -> Column:
    """Compute the ``FEATURES`` array for a non-null text, using the lexicon at ``lexicon_index``."""

    def process_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        values = np.zeros((len(texts), len(FEATURES)))
        lexicon_indices = lexicon_indices.to_numpy()
        for index in np.unique(lexicon_indices):
            chunks = _iter_batches(texts.filter(lexicon_indices == index))
            values[lexicon_indices == index] = np.vstack(
                [_extract_features(chunk, lexicons[index]) for chunk in chunks]
            )
        return pa.FixedSizeListArray.from_arrays(values.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(process_batch, "array<double>")(text, lexicon_index)


def _extract_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one feature row per text, processing each distinct token only once."""
    text_indices, token_ids, vocabulary = _tokenize(texts)
    stripped = _strip_punctuation(vocabulary)
    words = _normalise_tokens(stripped)
    n_words = np.bincount(text_indices, minlength=len(texts))

    def expand_to_words(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[token_ids]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(word_values)
        return np.bincount(text_indices[positions], word_values[positions], len(texts))

    def average_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_per_text(word_values) / np.maximum(n_words, 1)

    weights = _lookup_weights(words, lexicon)[token_ids]
    is_second_person = expand_to_words(
        pc.is_in(words, pa.array([f"{word} " for word in _SECOND_PERSON_WORDS.split()]))
    )
    is_obfuscated = expand_to_words(
        pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
    )
    columns = [
        n_words,
        average_per_text(weights),
        *(
            aggregate(weights >= level)
            for level in SEVERITIES
            for aggregate in (sum_per_text, average_per_text)
        ),
        average_per_text(is_second_person),
        sum_per_text(weights * _compute_proximity(is_second_person, text_indices)),
        average_per_text(
            expand_to_words(
                pc.and_(
                    pc.utf8_is_upper(stripped), pc.greater(pc.utf8_length(stripped), 1)
                )
            )
        ),
        average_per_text(
            expand_to_words(
                pc.subtract(pc.utf8_length(vocabulary), pc.utf8_length(stripped))
            )
        ),
        average_per_text(expand_to_words(pc.ends_with(vocabulary, "!"))),
        average_per_text(is_obfuscated),
        average_per_text(weights * is_obfuscated),
    ]
    return np.column_stack(columns)


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, a few megabytes each, to bound the memory used by tokenization."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BATCH_BYTES
    )
    starts = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1)]
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on whitespace and return each token's text index, each token's id, and the vocabulary indexed by id."""
    token_lists = pc.utf8_split_whitespace(texts)
    is_non_empty = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _strip_punctuation(tokens: pa.Array) -> pa.Array:
    return pc.utf8_trim(tokens, _PUNCTUATION).cast(pa.string())


def _normalise_tokens(stripped_tokens: pa.Array) -> pa.Array:
    """Lowercase and deobfuscate each token, then append a trailing space."""
    words = pc.utf8_lower(stripped_tokens)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    deobfuscated = pa.array(
        [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in words.filter(is_non_alpha).to_pylist()
        ],
        pa.string(),
    )
    return pc.binary_join_element_wise(
        pc.replace_with_mask(words, is_non_alpha, deobfuscated), "", " "
    )


def _lookup_weights(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the maximum lexicon weight among each word's stems."""
    stems = pa.array(list(lexicon), pa.string())
    weights = np.array([*lexicon.values(), 0], np.float32)
    stem_indices = (
        pc.index_in(pc.utf8_slice_codeunits(words, 0, length), stems)
        for length in STEM_LENGTHS
    )
    return np.max(
        [weights[indices.fill_null(len(stems)).to_numpy()] for indices in stem_indices],
        axis=0,
    )


def _compute_proximity(is_target: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest target word in its text, or 0 if none is in the window."""
    proximity = np.zeros(len(is_target), np.float32)
    positions = np.flatnonzero(is_target)
    for distance in range(_PROXIMITY_WINDOW_WORDS, 0, -1):
        for offset in (-distance, distance):
            origins = positions[
                (positions + offset >= 0) & (positions + offset < len(is_target))
            ]
            proximity[
                origins[text_indices[origins + offset] == text_indices[origins]]
                + offset
            ] = (1 / distance)
    return proximity
