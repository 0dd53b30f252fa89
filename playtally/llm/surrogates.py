"""Pseudonymize personal data with keyed, realistic surrogates using only column expressions.

A surrogate preserves the kind, format and script of the original value, and the gender of a name.
Each entity maps to one surrogate across the corpus regardless of spelling, which preserves
coreference. Surrogates are unique per entity, and generated values never match a real value in the
corpus.
"""

from __future__ import annotations

import hashlib
import hmac
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    initcap,
    isnull,
    left,
    lit,
    lower,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from playtally.functions.names import quoted_col
from playtally.llm.entities import (
    iban_remainder,
    normalize_mention,
    classify_mention,
    luhn_sum,
    mention_pattern,
)
from playtally.llm.expressions import (
    document_key,
    let,
    pack_rows,
    unpack_rows,
    with_pushdown_barrier,
)
from playtally.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES, SYLLABLE_LETTERS
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

_LOWER_CASE = (
    string.ascii_lowercase,
    "àáâäçèéêëíîïñóôöùúûü",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
)
# Each replacement character is drawn from the first alphabet that contains the original.
_ALPHABETS = [
    string.digits,
    *_LOWER_CASE,
    *(letters.upper() for letters in _LOWER_CASE),
]
_HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]
_HMAC_BLOCK_BYTES = 64


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    attempts: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace personal data with surrogates and add ``n_entities`` and ``entity_kinds``.

    Detects names, email and IP addresses, phone, card, account and social security numbers, access
    keys and password assignments. Card and account numbers must have valid check digits, and their
    surrogates have valid ones too. Given names are permuted within their script and gender.
    Surrogates are deterministic for a given ``secret`` and cannot be reversed without it. A key
    derived from the secret appears in query plans, so protect the event log as well.

    A surrogate that collides is regenerated. If the format has so few unused values that all
    ``attempts`` collide, the entity falls back to a unique tag such as ``[ipv4-3fa8...]``.

    Every input row is returned. Null and empty texts, and texts without entities, are unchanged.
    Texts are never truncated. Ids may be null or duplicated, and duplicate rows get identical
    results. Other columns pass through unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    text = col("row")[text_col]
    packed = pack_rows(docs, key=document_key(id_col, text_col))
    matches = regexp_extract_all(
        quoted_col(text_col), mention_pattern(quoted_col(text_col)), 0
    )
    mentions = materialize(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            posexplode(matches).alias("place", "mention"),
        )
        .transform(with_pushdown_barrier, kind=classify_mention(col("mention")))
        .withColumn("identity", normalize_mention(col("kind"), col("mention"))),
        "mentions",
    )
    entities = mentions.filter("kind IS NOT NULL").select("kind", "identity").distinct()
    replacement = _apply_mention_format(col("mention"), col("kind"), col("surrogate"))
    edit = struct("place", "kind", replacement.alias("new"))
    edits = (
        lookup_join(
            mentions,
            _assign_surrogates(entities, secret, attempts),
            ["kind", "identity"],
            "left",
        )
        .groupBy("key")
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    segments = split(text, mention_pattern(text))
    pieces = zip_with(
        segments, "edits.new", lambda segment, new: concat_ws("", segment, new)
    )
    kinds = coalesce(array_compact("edits.kind"), array())
    return unpack_rows(
        packed.join(edits, "key", "left"),
        {
            text_col: when(isnull("edits"), text).otherwise(array_join(pieces, "")),
            "n_entities": size(kinds).cast("long"),
            "entity_kinds": kinds,
        },
    )


def _assign_surrogates(entities: DataFrame, secret: str, attempts: int) -> DataFrame:
    """Assign each entity a unique ``surrogate``, retrying if it matches a real or assigned value."""
    pending = materialize(entities, "entities")
    real_values = pending.filter("kind != 'given_name'").withColumnRenamed(
        "identity", "surrogate"
    )
    assigned = pending.withColumn("surrogate", col("identity")).limit(0)
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("identity")
    )
    for attempt in range(attempts):
        seeded = with_pushdown_barrier(pending, seed=_hmac_seed(secret, attempt))
        candidates = materialize(
            seeded.select(
                "kind",
                "identity",
                _generate_surrogate(secret, attempt).alias("surrogate"),
            )
            .unionByName(
                real_values.union(assigned.drop("identity")), allowMissingColumns=True
            )
            .withColumn("free", row_number().over(collision_window) == 1)
            .filter("identity IS NOT NULL"),
            "surrogates",
        )
        assigned = assigned.unionByName(candidates.filter("free").drop("free"))
        pending = candidates.filter("NOT free").select("kind", "identity")
        if pending.isEmpty():
            return assigned
    fallback_tag = format_string("[%s-%.32s]", "kind", _hmac_seed(secret, attempts))
    return assigned.unionByName(pending.withColumn("surrogate", fallback_tag))


def _hmac_seed(secret: str, attempt: int) -> Column:
    """Compute the HMAC-SHA256 of the entity and attempt number, keyed by a hash of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = concat_ws(":", lit(attempt), "kind", "identity").cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def _seeded_randint(bound: Column | int, position: Column | int) -> Column:
    """Return an integer in ``[0, bound)`` determined by the row's ``seed`` and ``position``."""
    return pmod(xxhash64("seed", lit(position)), lit(bound)).cast("int")


def _pick_character(alphabet: Column, position: Column | int) -> Column:
    return substr(alphabet, _seeded_randint(F.length(alphabet), position) + 1, lit(1))


def _generate_surrogate(secret: str, attempt: int) -> Column:
    """Generate a surrogate in normalized form for the row's ``kind`` and ``identity``."""
    kind, identity = col("kind"), col("identity")
    length = F.length(identity)

    def format_by_kind(randomized: Column) -> Column:
        tld = substring_index(identity, ".", -1)
        email = concat(left(randomized, length - F.length(tld)), tld)
        card = concat(identity.substr(1, 1), substr(randomized, lit(2), length - 2))
        card_check = pmod(-luhn_sum(concat(card, lit("0"))), lit(10))
        country = identity.substr(1, 2)
        account = substr(randomized, lit(5))
        iban_check = 98 - iban_remainder(concat(country, lit("00"), account))
        return (
            when(kind == "email", email)
            .when(kind == "access_key", concat(identity.substr(1, 4), account))
            .when(kind == "card", concat(card, card_check))
            .when(
                kind == "iban", format_string("%s%02d%s", country, iban_check, account)
            )
            .when(
                kind.isin("phone", "ssn"),
                overlay(randomized, _pick_character(lit("234578"), 0), 1),
            )
            .otherwise(randomized)
        )

    return (
        when(kind == "given_name", _build_given_name_map(secret)[identity])
        .when(kind == "surname", _generate_surname(identity, extra_letters=attempt))
        .when(kind == "ipv4", _generate_ipv4_address(identity))
        .otherwise(let(_randomize_characters(identity), format_by_kind))
    )


def _randomize_characters(value: Column) -> Column:
    """Randomize each letter and digit within its alphabet, using Latin for unknown alphabets."""
    alphabets = when(value.rlike(r"\A[\p{XDigit}:-]+\z"), lit(_HEX_ALPHABETS))
    alphabets = alphabets.otherwise(lit(_ALPHABETS))

    def randomize_character(character: Column, position: Column) -> Column:
        matching_alphabet = get(
            F.filter(alphabets, lambda alphabet: alphabet.contains(character)), 0
        )
        latin_fallback = when(character.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase)
        return _pick_character(
            coalesce(matching_alphabet, latin_fallback, character), position
        )

    return array_join(transform(split(value, ""), randomize_character), "")


def _generate_ipv4_address(address: Column) -> Column:
    """Generate an IPv4 address, preserving the number of digits in each octet."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, n_choices = (
            lit(values)[F.length(octet) - 1] for values in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_randint(n_choices, position)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _build_given_name_map(secret: str) -> Column:
    """Map each given name to the next of the same script and gender, in cyclic HMAC order."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return str_to_map(lit(",".join(map(":".join, pairs))))


def _generate_surname(surname: Column, extra_letters: int) -> Column:
    """Generate a pronounceable surname, preserving the script and any gendered suffix."""
    suffix = regexp_extract(surname, rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})\z", 0)
    letters = lit(list(SYLLABLE_LETTERS["Latin"]))
    for script, script_letters in SYLLABLE_LETTERS.items():
        letters = when(
            surname.rlike(rf"\A\p{{Is{script}}}"), lit(list(script_letters))
        ).otherwise(letters)
    stem_length = greatest(F.length(surname) - F.length(suffix), lit(4)) + extra_letters
    # Suffixes start with a vowel, so a stem followed by one must end in a consonant.
    last_index = stem_length - 1 + when(suffix != "", 1 - stem_length % 2).otherwise(0)
    stem = transform(
        sequence(lit(0), last_index), lambda i: _pick_character(letters[i % 2], i)
    )
    return initcap(concat(array_join(stem, ""), suffix))


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, dialing prefix or capitalization to the surrogate."""
    characters = split(mention, "")

    def replace_character(character: Column, position: Column) -> Column:
        from_end = regexp_count(substr(mention, position + 1), lit(r"[A-Z\d]"))
        is_replaced = character.rlike(r"[A-Z\d]") & (from_end <= F.length(surrogate))
        return when(is_replaced, substr(surrogate, -from_end, lit(1))).otherwise(
            character
        )

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    with_separators = array_join(transform(characters, replace_character), "")
    case_matched = array_join(
        zip_with(characters, split(surrogate, ""), match_case), ""
    )
    return (
        when(kind.isNull(), mention)
        .when(surrogate.startswith("["), surrogate)
        .when(kind.isin("card", "iban", "phone", "ssn"), with_separators)
        .when(kind == "email", case_matched)
        .otherwise(surrogate)
    )
