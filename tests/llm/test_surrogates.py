"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import re

from pyspark.sql.functions import lit

from playtally.llm import jobs
from playtally.llm.person_names import GIVEN_NAMES
from playtally.llm.surrogates import replace_personal_data
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir


def run_replacement(spark, texts, secret="test", **options):
    result = replace_personal_data(
        make_documents(spark, list(enumerate(texts))), secret, **options
    )
    return sorted(result.select("doc_id", "text", "entity_kinds").collect())


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_surrogates_preserve_entity_kind_and_format(spark):
    cases = [
        (
            "email",
            "Jo.Doe7@mail.example.org",
            r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
        ),
        ("email", "иван@example.com", r"[а-яё]{4}@[a-z]{7}\.com"),
        ("phone", "+1 (454) 555-0113", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
        ("phone", "+49 30 5550 1234", r"\+49 \d\d \d{4} \d{4}"),
        ("card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("iban", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ("ssn", "078-05-1120", r"\d{3}-\d\d-\d{4}"),
        ("ipv4", "203.0.113.42", r"[12]\d\d\.\d\.[12]\d\d\.\d\d"),
        ("ipv6", "2001:db8:0:0:0:ff00:42:8329", r"[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}"),
        ("access_key", "AKIA" + "EXAMPLE0" * 2, r"AKIA([A-Z]{7}\d){2}"),
        ("secret", "password=0a1b2c3d4e", r"password=(\d[a-f]){5}"),
        (
            "secret",
            'token = "made-up-T0ken"',
            r'token = "[a-z]{4}-[a-z]{2}-[A-Z]\d[a-z]{3}"',
        ),
    ]
    texts = [f"see {value}, then." for _, value, _ in cases]
    first_pass = run_replacement(spark, texts)
    second_pass = run_replacement(spark, [row.text for row in first_pass])
    for (kind, value, pattern), row, second_pass_row in zip(
        cases, first_pass, second_pass
    ):
        assert re.fullmatch(f"see {pattern}, then.", row.text) and value not in row.text
        assert row.entity_kinds == second_pass_row.entity_kinds == [kind]
    assert passes_luhn(first_pass[4].text)
    assert all(
        baseline.text != rekeyed.text
        for baseline, rekeyed in zip(first_pass, run_replacement(spark, texts, "other"))
    )


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Smith met John Smith and Dr. O'Neil , said Mary",
        "Анна Петрова",
        "Νίκος Παππάς",
        "Mr Smith",
    ]
    english, russian, greek, other_doc = (
        row.text.split() for row in run_replacement(spark, texts)
    )
    assert (
        english[0] == english[-1] != "Mary"
        and english[0] in GIVEN_NAMES["Latin", "female"].split()
    )
    assert english[3] != "John" and english[3] in GIVEN_NAMES["Latin", "male"].split()
    assert (
        english[1] == english[4] == other_doc[1] not in ("Smith", english[7], "O'Neil")
    )
    assert russian[0] in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]+ова", russian[1]
    )
    assert greek[0] in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]+άς", greek[1]
    )


def test_format_variants_map_to_same_surrogate(spark):
    texts = ["+1 (454) 555-0113", "454.555.0113", "A@Example.com", "a@example.com"]
    intl_phone, local_phone, mixed_case_email, lowercase_email = (
        row.text for row in run_replacement(spark, texts)
    )
    assert re.sub(r"\D", "", intl_phone) == "1" + re.sub(r"\D", "", local_phone)
    assert mixed_case_email != lowercase_email == mixed_case_email.lower()


def test_surrogates_do_not_collide_in_small_value_space(spark, no_broadcast):
    original_ips = [
        ".".join(str(number)) for number in range(1111, 6000) if "0" not in str(number)
    ]
    surrogates = [row.text for row in run_replacement(spark, original_ips, attempts=3)]
    assert len(set(surrogates)) == len(original_ips) and set(surrogates).isdisjoint(
        original_ips
    )
    n_placeholders = sum(text.startswith("[ipv4-") for text in surrogates)
    assert 0 < n_placeholders < len(original_ips) / 2


def test_handles_edge_case_rows_without_false_positives(spark):
    non_pii_texts = [
        None,
        "",
        "v1.2.3.4.5 on 2025-03-03, 4111111111111112, 300.1.1.1, the token: nothing",
    ]
    long_text = "write to a@example.com " * 30_000
    rows = [(None, text) for text in non_pii_texts * 2] + [
        (1, long_text),
        (1, long_text),
        (1, "b@example.com"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "n_entities", lit("old")
    )
    result = replace_personal_data(docs, "test").cache()
    assert sorted(row.n_entities for row in result.collect()) == [0] * 6 + [
        1,
        30_000,
        30_000,
    ]
    assert {row.text for row in result.filter("n_entities = 0").collect()} == set(
        non_pii_texts
    )
    assert result.filter(
        "text LIKE '%example%'"
    ).isEmpty() and preserves_clashing_columns(result)
    assert replace_personal_data(docs.limit(0), "test").count() == 0


def test_replaces_only_pii_in_sample_data(spark):
    pii_pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|AKIA\w{16}|[0-9a-f]{18,}|\d{16}"
    texts_by_id = {
        r.doc_id: r.text
        for r in jobs.pseudonymised_documents(spark, sample_dir("sf0.01")).collect()
    }
    for doc in sample_rows("documents"):
        pii_values = re.findall(pii_pattern, doc["text"])
        pii_values = [
            value for value in pii_values if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in texts_by_id[doc["doc_id"]] for value in pii_values)
        assert len(texts_by_id[doc["doc_id"]]) == len(doc["text"])
        assert (
            re.search(r"\d|AKIA", doc["text"])
            or texts_by_id[doc["doc_id"]] == doc["text"]
        )
