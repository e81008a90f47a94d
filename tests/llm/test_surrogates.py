"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re

import pytest

from skyledger.llm.personal_names import FAMILY_NAME_SUFFIXES, GIVEN_NAMES
from skyledger.llm.surrogates import assign_surrogates, pseudonymise
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import documents, generate_text

PII_TEXTS = [
    "é😀 ann.lee7@mail.example.com, +1 (212) 555-0142, 4111 1111 1111 1111, 203.0.113.9, 078-05-1120.",
    "ANN.LEE7@mail.example.com, 212.555.0142, 4111111111111111, +49 30 5550199, +12125550142",
    "Laura Quenby met Peter Quenby. Ms Quenby told Dr. Harrowson that Laura was there.",
    "Ольга Тестова и Иван Тестов",
    "Ελένη Δοκιμοπούλου",
    f"{generate_text(0, 100_000)} 203.0.113.9",
    "Pay GB00 TEST 1234 5678 9012 34 NOW, that is GB00TEST12345678901234, or DE00 1111 2222 3333 4444 55.",
]
NON_PII_TEXTS = [
    None,
    "",
    "Version 1.2.3.4.5 of 2026-03-01 costs 1,234.56; see 999.1.1.1 or 1712345678901. The Big Apple",
]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*PII_TEXTS, *NON_PII_TEXTS, PII_TEXTS[0], PII_TEXTS[0]]
    return documents(spark, texts, doc_id=[*range(len(texts) - 2), 0, None])


@pytest.fixture(scope="module")
def result(docs):
    return pseudonymise(docs, "a key for tests")


@pytest.fixture(scope="module")
def rows(result):
    return {row["doc_id"]: row for row in collect_dicts(result)}


def surrogates(row):
    return [entity["surrogate"] for entity in row["entities"]]


def shape(text):
    return re.sub("[a-z]", "a", re.sub(r"\d", "0", text))


def digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_all_detected_entities_and_preserves_other_text(rows):
    for doc_id, text in enumerate(PII_TEXTS):
        assert rows[doc_id]["entities"]
        for entity in reversed(rows[doc_id]["entities"]):
            assert text[entity["start"] : entity["end"]] not in rows[doc_id]["text"]
            text = text[: entity["start"]] + entity["surrogate"] + text[entity["end"] :]
        assert rows[doc_id]["text"] == text


def test_surrogates_preserve_type_and_format(rows):
    assert [entity["kind"] for entity in rows[0]["entities"]] == [
        "email",
        "phone",
        "card",
        "ip",
        "ssn",
    ]
    email, phone, card, ip_address, ssn = surrogates(rows[0])
    assert shape(email) == "aaa.aaa0@aaaa.aaaaaaa.aaa" and email.endswith(".com")
    assert shape(phone) == "+0 (000) 000-0000" and phone.startswith("+1 ")
    assert shape(card) == "0000 0000 0000 0000" and card.startswith("4")
    assert (
        sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(digits(card))
        )
        % 10
        == 0
    )
    assert [0 <= int(octet) <= 255 for octet in ip_address.split(".")] == [True] * 4
    assert shape(ssn) == "000-00-0000"


def test_surrogates_are_consistent_across_documents_and_formats(rows):
    email, phone, card, ip_address, _ = surrogates(rows[0])
    same_email, dotted_phone, compact_card, german_phone, compact_phone = surrogates(
        rows[1]
    )
    assert (same_email, compact_card, surrogates(rows[5])) == (
        email,
        digits(card),
        [ip_address],
    )
    assert (
        f"1{digits(dotted_phone)}" == digits(compact_phone) == digits(phone)
        and shape(dotted_phone) == "000.000.0000"
    )
    assert german_phone.startswith("+49 ")


def test_iban_surrogates_preserve_country_and_grouping_with_valid_check_digits(rows):
    assert [entity["kind"] for entity in rows[6]["entities"]] == ["iban"] * 3
    grouped_iban, compact_iban, german_iban = surrogates(rows[6])
    assert (
        re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", grouped_iban)
        and grouped_iban.replace(" ", "") == compact_iban
    )
    assert shape(german_iban) == "DE00 0000 0000 0000 0000 00"
    for iban in (compact_iban, german_iban.replace(" ", "")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_name_surrogates_preserve_gender_script_and_coreference(rows):
    laura, surname, peter, *repeated_surnames, other_surname, repeated_laura = (
        surrogates(rows[2])
    )
    assert laura == repeated_laura and laura in GIVEN_NAMES["Latin", "female"].split()
    assert peter in GIVEN_NAMES["Latin", "male"].split()
    assert (
        repeated_surnames == [surname, surname]
        and other_surname != surname
        and re.fullmatch("[A-Z][a-z]+son", other_surname)
    )

    olga, female_surname, ivan, male_surname = surrogates(rows[3])
    assert (
        olga in GIVEN_NAMES["Cyrillic", "female"].split()
        and ivan in GIVEN_NAMES["Cyrillic", "male"].split()
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ов", male_surname)
        and female_surname == f"{male_surname}а"
    )
    assert re.fullmatch("[Α-Ω][α-ω]+οπούλου", surrogates(rows[4])[1])


def test_preserves_all_rows_and_non_pii_text_without_python_udfs(docs, result, rows):
    assert collect_sorted_tuples(
        result, "doc_id", "row", "digest"
    ) == collect_sorted_tuples(docs, "doc_id", "row", "digest")
    assert rows[None]["text"] == rows[0]["text"]
    non_pii_rows = [rows[len(PII_TEXTS) + i] for i in range(len(NON_PII_TEXTS))]
    assert [(row["text"], row["entities"]) for row in non_pii_rows] == [
        (text, []) for text in NON_PII_TEXTS
    ]
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_surrogates_depend_on_the_key_and_not_on_partitioning(spark):
    identities_df = spark.range(50).selectExpr(
        "'phone' AS kind", "string(2125550100 + id) AS identity"
    )
    single_partition, multi_partition = (
        collect_sorted_tuples(
            assign_surrogates(identities_df.repartition(num_partitions), "one")
        )
        for num_partitions in (1, 3)
    )
    assert single_partition == multi_partition and not set(single_partition) & set(
        collect_sorted_tuples(assign_surrogates(identities_df, "other"))
    )


def test_colliding_surrogates_are_regenerated_until_unique(spark):
    identities_df = spark.range(3000, 3400).selectExpr(
        "'phone' AS kind", "string(id) AS identity"
    )
    original_values, surrogate_values = zip(
        *collect_sorted_tuples(
            assign_surrogates(identities_df, "key"), "identity", "surrogate"
        )
    )
    assert len(set(original_values)) == len(set(surrogate_values)) == 400 and not set(
        original_values
    ) & set(surrogate_values)


def test_surrogate_stems_do_not_end_with_family_name_suffixes(spark):
    stem_expr = "'Qu' || translate(string(id), '0123456789', 'abcdefghij')"
    identities_df = spark.range(100, 1000).selectExpr(
        "'family_name' AS kind", f"{stem_expr} AS identity"
    )
    surrogate_stems = {
        name
        for (name,) in collect_sorted_tuples(
            assign_surrogates(identities_df, "key"), "surrogate"
        )
    }
    # A suffix is only recognised after a stem of at least three letters.
    assert len(surrogate_stems) == 900 and not [
        name
        for name in surrogate_stems
        if name[3:].endswith(tuple(FAMILY_NAME_SUFFIXES))
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(pseudonymise(documents(spark, []), "key")) == []
