"""Card number masking for dedicated columns and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_replace,
    repeat,
    substring,
    when,
)

from tillwatch.functions.columns import ColumnOrName, to_column

MIN_CARD_LENGTH = 13
MAX_CARD_LENGTH = 19


def _mask_middle(card: Column, prefix_length: int) -> Column:
    mask = repeat(lit("X"), length(card) - (prefix_length + 4))
    return concat(substring(card, 1, prefix_length), mask, substring(card, -4, 4))


def mask_4_4(card: ColumnOrName) -> Column:
    """Mask a card number for alerts, keeping the first and last four characters. Return XXXX if shorter than eight."""
    card = to_column(card)
    return when(length(card) < 8, "XXXX").otherwise(_mask_middle(card, 4))


def mask_6_4(card: ColumnOrName) -> Column:
    """Mask a card number for storage, keeping the first six and last four characters. No-op for lengths up to ten."""
    card = to_column(card)
    return when(length(card) > 10, _mask_middle(card, 6)).otherwise(card)


def count_card_numbers(text: ColumnOrName) -> Column:
    """Count the sequences of 13 to 19 digits in a string."""
    return regexp_count(
        text, lit(f"(?<![0-9])[0-9]{{{MIN_CARD_LENGTH},{MAX_CARD_LENGTH}}}(?![0-9])")
    )


def redact_card_numbers(text: ColumnOrName) -> Column:
    """Mask every sequence of 13 to 19 digits in a string, keeping the first six and last four as in `mask_6_4`."""
    redacted = to_column(text)
    for mask_length in range(MIN_CARD_LENGTH - 10, MAX_CARD_LENGTH - 10 + 1):
        pattern = f"(?<![0-9])([0-9]{{6}})[0-9]{{{mask_length}}}([0-9]{{4}})(?![0-9])"
        redacted = regexp_replace(redacted, pattern, f"$1{'X' * mask_length}$2")
    return redacted


def redact_payload(payload: ColumnOrName) -> Column:
    """Redact card numbers from a malformed payload so it is safe to store.

    The `card_number` value is replaced entirely, since it may contain spaces or be truncated. Card-like digit
    sequences elsewhere in the payload are masked.
    """
    return redact_card_numbers(
        regexp_replace(payload, r'("card_number"\s*:\s*"?)[0-9][0-9 -]*', "$1XXXX")
    )
