"""Column expressions for validating account number checksums. Separators are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)


def digit_count(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]", ""))


def is_luhn_valid(value: Column) -> Column:
    """Validate a payment card's Luhn checksum, doubling every second digit from the right."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return _total(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def mod97(value: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end and check that mod 97 is 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def routing_checksum(value: Column) -> Column:
    """Validate a US bank routing number's checksum using the repeating weights 3, 7 and 1."""
    terms = transform(
        _extract_digits(value), lambda digit, index: digit * lit([3, 7, 1])[index % 3]
    )
    return _total(terms) % 10 == 0


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
