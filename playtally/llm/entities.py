"""Detect PII and credentials in text using only native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from playtally.llm.expressions import array_sum, let
from playtally.llm.person_names import GIVEN_NAMES, TITLES

_WHOLE_WORDS = r"(?<![\p{L}\p{N}])(?:%s)(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Regex for each entity type. If several match, the first takes precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "access_key": r"A[KS]IA[A-Z\d]{16}|gh[oprsu]_[A-Za-z\d]{36}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?[A-Z\d]\d[A-Z\d]{2}){1,6}(?: ?\d{1,3})?",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7}",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
_ASSIGNED_SECRET = (
    r"""(?<=[=:"']|[=:] )"""
    r"""(?<=(?i:password|passwd|secret|token|api_key|api-key|apikey)["']? ?[=:] ?["']?)"""
    r"(?!(?<=: )\p{L}++(?![\w+/@#$%&*-]))[\p{L}\w+/@#$%&*!-]{6,}+(?:\.[\w-]{6,}+){0,2}={0,2}"
)
_PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<![\p{L}\p{N}])"
    rf"(?:(?:{'|'.join(TITLES)})\.? |(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) ))"
    rf"((?:(?:{'|'.join(_ALL_GIVEN_NAMES)}) ){{0,2}}{_NAME})"
)


def mention_pattern(text: Column) -> Column:
    """Build a regex matching every entity mention in ``text``, or null if none is possible.

    A person is detected by a title or a known given name followed by a capitalised word. Each word
    of that name is then matched throughout the text, so a standalone surname is also detected.
    """
    person_names = regexp_extract_all(text, lit(_PERSON), 1)
    name_tokens = array_distinct(
        flatten(transform(person_names, lambda name: split(name, " ")))
    )
    # Most texts lack the characters the structured patterns need, so skip those expensive regexes.
    passes_prefilter = (
        text.rlike(r"[\d@=:_]") | text.contains("AKIA") | text.contains("ASIA")
    )
    structured_patterns = when(
        passes_prefilter, "|".join([*_ENTITY_PATTERNS.values(), _ASSIGNED_SECRET])
    )
    alternatives = concat_ws(
        "|", structured_patterns, sort_array(name_tokens, asc=False)
    )
    return let(
        alternatives,
        lambda pattern: when(pattern != "", format_string(_WHOLE_WORDS, pattern)),
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a :func:`mention_pattern` match, or null if its checksum fails."""
    checksum_checks = {
        "card": luhn_sum(_extract_digits(mention)) % 10 == 0,
        "iban": iban_remainder(replace(mention, lit(" "))) == 1,
    }
    kind = when(mention.isin(_ALL_GIVEN_NAMES), "given_name")
    for name, pattern in {**_ENTITY_PATTERNS, "surname": _NAME}.items():
        validated_kind = when(checksum_checks.get(name, lit(True)), name)
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), validated_kind)
    return kind.otherwise("secret")


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form of a mention, so formatting variants compare equal."""
    return (
        when(kind == "email", lower(mention))
        .when(kind.isin("card", "ssn"), _extract_digits(mention))
        .when(kind == "phone", right(_extract_digits(mention), lit(10)))
        .when(kind == "iban", replace(mention, lit(" ")))
        .otherwise(mention)
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.try_cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return array_sum(transform(split(reverse(digits), ""), weight_digit))


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), iban.substr(1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")
