"""Column expressions for bounded edit distance, measured in code points or whole words."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    bit_count,
    bitwise_not,
    call_function,
    decode,
    get,
    getbit,
    least,
    lit,
    log2,
    lpad,
    octet_length,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from cabinpulse.llm.expressions import let

# The band of 2 * max_edits + 1 diagonals, plus its carry bit, must fit in a signed 64-bit integer.
MAX_EDITS = 30

# Start of a contiguous range of about a million code points, used to encode words as characters.
_FIRST_WORD_CODE = 0x10000

# Spark's levenshtein is quadratic even with a threshold. From this length, trimming common affixes first is faster.
_LONG_TEXT = 192

_LETTERS = [chr(code) for code in range(64, 96)]


def shared_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""
    min_length = least(F.length(left), F.length(right))
    steps = transform(
        sequence(log2(min_length + 1).cast("int"), lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )

    def extend_prefix(length: Column, step: Column) -> Column:
        return when(
            F.left(left, length + step) == F.left(right, length + step), length + step
        ).otherwise(length)

    return least(aggregate(steps, lit(0), extend_prefix), min_length)


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram flips one bit. An edit flips at most four bits."""

    def build_sketch(characters: Column) -> Column:
        bits = transform(
            characters, lambda character, i: F.hash(character, get(characters, i + 1))
        )
        return aggregate(
            bits, _long(0), lambda acc, bit: acc.bitwiseXOR(_shift_left(_long(1), bit))
        )

    return let(split(text, ""), build_sketch)


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Prefilter on ``bigram_parities``. Returns false only if the edit distance must exceed ``max_edits``."""
    return bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two strings differ by at most ``max_edits`` insertions, deletions and substitutions."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    trimmed = _trim_common_affixes(left, right)
    characters = transform(trimmed, lambda text: array_remove(split(text, ""), ""))
    distance = let(
        characters, lambda pair: _banded_distance(pair[0], pair[1], max_edits)
    )
    return when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance <= max_edits
    ).otherwise(False)


def _trim_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix from both strings, which does not change their edit distance."""

    def strip_prefix_and_reverse(pair: Column, _: Column) -> Column:
        return let(
            shared_prefix_length(pair[0], pair[1]),
            lambda prefix_length: transform(
                pair, lambda text: reverse(substr(text, prefix_length + 1))
            ),
        )

    # The first pass strips the prefix. The second strips the suffix and restores the original order.
    return aggregate(
        array(lit("front"), lit("back")), array(left, right), strip_prefix_and_reverse
    )


def _within_levenshtein(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two strings are within ``max_edits`` using Spark's built-in ``levenshtein``."""

    def levenshtein(*texts: Column) -> Column:
        return call_function("levenshtein", *texts, max_edits)

    trimmed_distance = let(
        _trim_common_affixes(left, right), lambda pair: levenshtein(pair[0], pair[1])
    )
    return (
        when(F.length(left) < _LONG_TEXT, levenshtein(left, right)).otherwise(
            trimmed_distance
        )
        >= 0
    )


def outline(words: Column) -> Column:
    """Hash each word to one letter of a small alphabet. Outline distance is a lower bound on word edit distance."""
    letters = lit(_LETTERS)
    return array_join(
        transform(
            words, lambda word: letters[F.hash(word).bitwiseAND(len(_LETTERS) - 1)]
        ),
        "",
    )


def letter_counts(text: Column) -> Column:
    """Count the occurrences of each letter in an ``outline``."""
    return array(
        *[
            octet_length(text) - octet_length(replace(text, lit(letter)))
            for letter in _LETTERS
        ]
    )


def passes_count_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Prefilter on ``letter_counts``. Returns false only if the edit distance must exceed ``max_edits``.

    An edit changes at most two counts, each by one.
    """
    return (
        sum(F.abs(get(left, i) - get(right, i)) for i in range(len(_LETTERS)))
        <= 2 * max_edits
    )


def passes_outline_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Prefilter on outlines. Returns false only if the edit distance must exceed ``max_edits``."""
    return _within_levenshtein(left, right, max_edits)


def within_word_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two arrays of word hashes differ by at most ``max_edits`` insertions, deletions and substitutions.

    The threshold may be too large for a bit-vector band, so each word is encoded as one character for ``levenshtein``.
    The encoding uses the low bits of the hash or, if those collide, the word's position in the pair's vocabulary.
    """

    def get_low_bits(word: Column) -> Column:
        return word.bitwiseAND(_long(2**20 - 1))

    def encode_with(pair: Column, get_code: Callable[[Column], Column]) -> Column:
        def to_hex(word: Column) -> Column:
            return lpad(F.hex(get_code(word) + _FIRST_WORD_CODE), 8, "0")

        return transform(
            pair,
            lambda words: decode(
                unhex(array_join(transform(words, to_hex), "")), "UTF-32"
            ),
        )

    def encode_pair(pair: Column, vocabulary: Column) -> Column:
        is_collision_free = size(
            array_distinct(transform(vocabulary, get_low_bits))
        ) == size(vocabulary)
        by_position = encode_with(pair, lambda word: array_position(vocabulary, word))
        return when(is_collision_free, encode_with(pair, get_low_bits)).otherwise(
            by_position
        )

    def is_within_threshold(pair: Column) -> Column:
        texts = let(
            array_union(pair[0], pair[1]),
            lambda vocabulary: encode_pair(pair, vocabulary),
        )
        exact_check = let(
            texts,
            lambda encoded: _within_levenshtein(encoded[0], encoded[1], max_edits),
        )
        lower_bound = size(array_except(pair[0], pair[1]))
        upper_bound = size(
            array_remove(zip_with(pair[0], pair[1], lambda x, y: x.eqNullSafe(y)), True)
        )
        return (
            when(lower_bound > max_edits, False)
            .when(upper_bound <= max_edits, True)
            .otherwise(exact_check)
        )

    return let(array(left, right), is_within_threshold)


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most ``max_edits``, otherwise some larger value.

    Implements Myers' bit-vector recurrence in Hyyrö's diagonal form (2003). Bit b represents diagonal
    b - max_edits of the distance matrix, and ``rises`` and ``falls`` are the +1 and -1 vertical delta
    vectors (VP and VN). The distance is tracked along the diagonal that ends in the matrix's last cell.
    """
    width = 2 * max_edits + 1
    band_mask = _long(2**width - 1)
    padding_mask = _long(2**max_edits - 1)
    length_diff = size(rows) - size(columns)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("rises"), vn.alias("falls"), distance.alias("distance"))

    def get_match_mask(column: Column) -> Column:
        band_chars = [get(rows, column + (bit - max_edits)) for bit in range(width)]
        bits = [
            when(band_chars[bit] == columns[column], _long(2**bit)).otherwise(0)
            for bit in range(width)
        ]
        return reduce(Column.bitwiseOR, bits)

    def advance(state: Column, column: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def get_zero_diagonals(matches: Column) -> Column:
            return (
                (matches.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(matches)
                .bitwiseOR(vn)
            )

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp)
                .bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp)))
                .bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp).bitwiseAND(band_mask),
                state["distance"] + 1 - getbit(d0, length_diff + max_edits),
            )

        next_state = let(let(get_match_mask(column), get_zero_diagonals), update_state)
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        band_mask - padding_mask, padding_mask, F.abs(length_diff)
    )
    return aggregate(
        transform(columns, lambda _, column: column), initial_state, advance
    )["distance"]


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _shift_left(bits: Column, shift: Column) -> Column:
    """Shift ``bits`` left by a column value. Only the low six bits of ``shift`` are used."""
    return call_function("shiftleft", bits, shift)
