"""Document fingerprinting by winnowing, using only built-in functions and no shuffle.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Each word n-gram of length ``ngram_size`` is hashed, and the minimum hash is selected
from each sliding window of ``window_size`` hashes. Two texts that share ``ngram_size + window_size - 1``
consecutive words are guaranteed to share a selected hash, whose positions locate the match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.llm.arrays import let, rolling_hashes, drop_first
from tillhouse.llm.corpus import words_of

GRAM_WORDS = 5
WINDOW = 8
_LOW_BITS_MASK = 2**31 - 1


def with_fingerprints(
    docs: DataFrame, ngram_size: int = GRAM_WORDS, window_size: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprint`` column by applying ``winnow`` to the full ``text`` of each row."""
    return docs.withColumn("fingerprint", winnow("text", ngram_size, window_size))


def winnow(
    text: ColumnOrName, ngram_size: int = GRAM_WORDS, window_size: int = WINDOW
) -> Column:
    """Return the selected n-grams in order, as structs of ``hash`` and the first word's zero-based ``position``.

    Ignores case and whitespace differences. Hashes are compared by their upper 33 bits, with ties going to
    the rightmost. A text shorter than one n-gram or window is treated as a single n-gram or window.
    The fingerprint is empty if the text is null or has no words.
    """
    if not 1 <= ngram_size <= 32 or window_size < 1:
        raise ValueError("A gram has 1 to 32 words, and a window at least one gram")
    word_hashes = F.transform(words_of(F.lower(text)), lambda word: F.xxhash64(word))
    return let(
        rolling_hashes(word_hashes, ngram_size),
        lambda ngrams: window_minima(ngrams, window_size),
    )


def window_minima(hashes: Column, window_size: int) -> Column:
    """Return the ``hash`` and ``position`` of each sliding window's rightmost minimum, deduplicated."""
    # Pack the inverted position into the low bits, so the minimum both breaks ties and encodes its position.
    minima = F.transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_BITS_MASK) - position
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = _min_with_shifted(minima, step)
        span += step
    full_window_minima = F.slice(
        minima, 1, F.greatest(F.size(hashes) - window_size + 1, F.lit(1))
    )

    def unpack_minimum(minimum: Column) -> Column:
        position = (_LOW_BITS_MASK - minimum.bitwiseAND(_LOW_BITS_MASK)).cast("int")
        return F.struct(hashes[position].alias("hash"), position.alias("position"))

    return F.transform(F.array_distinct(full_window_minima), unpack_minimum)


def fingerprint_similarity(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    hashes = as_column(fingerprint)["hash"]
    other_hashes = as_column(other)["hash"]
    jaccard = F.try_divide(
        F.size(F.array_intersect(hashes, other_hashes)),
        F.size(F.array_union(hashes, other_hashes)),
    )
    return F.coalesce(jaccard, F.lit(1.0))


def shared_grams(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return each shared ``hash`` with its first occurrence on each side, as ``position`` and ``other_position``."""

    def tag_side(ngrams: ColumnOrName, sign: int) -> Column:
        return F.transform(
            ngrams,
            lambda gram: F.struct(
                gram["hash"].alias("hash"),
                (sign * (gram["position"] + 1)).alias("place"),
            ),
        )

    def match_adjacent(left: Column, right: Column) -> Column:
        positions = (-left["place"] - 1).alias("position"), (right["place"] - 1).alias(
            "other_position"
        )
        is_match = (
            (left["hash"] == right["hash"]) & (left["place"] < 0) & (right["place"] > 0)
        )
        return F.when(is_match, F.struct(left["hash"].alias("hash"), *positions))

    # Negate one side's positions so that a hash's first occurrences on the two sides are adjacent after sorting.
    merged = F.sort_array(F.concat(tag_side(fingerprint, -1), tag_side(other, 1)))
    return F.array_compact(
        let(
            merged,
            lambda ngrams: F.zip_with(ngrams, drop_first(ngrams, 1), match_adjacent),
        )
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` items with hexadecimal hashes."""
    items = F.transform(
        fingerprint,
        lambda gram: F.concat_ws("@", F.hex(gram["hash"]), gram["position"]),
    )
    return F.array_join(items, " ")


def _min_with_shifted(values: Column, offset: int) -> Column:
    return let(
        values,
        lambda arr: F.zip_with(
            arr, drop_first(arr, offset), lambda left, right: F.least(left, right)
        ),
    )
