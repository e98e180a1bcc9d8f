"""All names, addresses, numbers and keys in this file are synthetic test data."""

from __future__ import annotations

import hmac
import random
import re
from ipaddress import IPv6Address

import pytest
from pyspark.sql import functions as F

from hamsift.llm import surrogates
from hamsift.llm.names import GIVEN_NAMES, collect_given_names
from hamsift.llm.surrogates import hmac_sha256, replace_personal_data
from hamsift.sizing import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LONG_TEXT = random_text(random.Random(1), 200_000)
TEXTS = {
    20: "Call +1 (544) 555-8128 or 544-555-8128, not +49 30 1234567.",
    21: "Write to Ana.Doe7@Example.org; ana.doe7@example.org answers from 10.0.200.31.",
    22: "4111 1111 1111 1111 is 4111111111111111, and 078-05-1120 is no card.",
    23: "Maria Lopez met Mr. John O'Neill. Later Lopez and MARIA left, but maria stayed.",
    24: "Ms Lopez called (544) 555-8128.",
    25: "Ольга Петрова и Иван Петров. Νίκος Παππάς.",
    26: "Version 1.2.3.4.5, 4111111111111112, 300.1.1.1, 2025-03-04, New York, Maria. Paul Paul",
    27: f"{LONG_TEXT} 10.0.200.31",
    28: "4111111111111112 4111111111111111",
    29: "GB82 WEST 1234 5698 7654 32 (GB82WEST12345698765432) OR BE68 5390 0754 7034 SOON",
    30: "[2001:db8::a0:1]:80 is 2001:0DB8:0:0:0000:0:00A0:1, not 2001:db8:a0::1 or fe80::7.",
    31: "GB83WEST12345698765432, DE89 3704, face::add, 2025:03:04 12:30, 2001:1:2:3:4:5:6:7:8",
    32: "Kevin Anderson wrote to Priya Sharma, John F. Kennedy and Maria van der Berg.",
    33: "Mr. Tobiah Quill Marsh met Mrs. Dr. Ysolde Green-Vale. Then Marsh left.",
    34: "Smith, John; Hello, Maria",
    35: "Иван Петров и Анна Смирнова ждали Ивана Петрова с Анной Смирновой.",
    36: "Mary May left in May, and May rang 020 7946 0958.",
    37: " and ".join(f"Dr {name.title()}x" for name in LONG_TEXT.split()[:8000]),
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *TEXTS.items(),
    (24, TEXTS[24]),
    (None, TEXTS[24]),
    (None, "plain"),
]


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.fixture(scope="module")
def rewritten(spark):
    return replace_personal_data(documents(spark, ROWS), "test key").collect()


@pytest.fixture(scope="module")
def made(rewritten):
    return {
        row.doc_id: [replacement.surrogate for replacement in row.replacements]
        for row in rewritten
    }


def test_numbers_and_addresses_get_format_preserving_surrogates(rewritten, made):
    rows_by_id = {row.doc_id: row for row in rewritten}
    for doc_id in (20, 21, 22, 27, 28):
        assert shape(rows_by_id[doc_id].text) == shape(TEXTS[doc_id])
        assert not any(surrogate in TEXTS[doc_id] for surrogate in made[doc_id])
    kinds = [
        replacement.kind
        for doc_id in (20, 21, 22)
        for replacement in rows_by_id[doc_id].replacements
    ]
    assert (
        kinds
        == "phone phone phone email email ip_address card card social_security".split()
    )
    assert made[20][2].startswith("+49 ") and made[21][0].endswith(".org")
    assert max(map(int, made[21][2].split("."))) < 256
    digits = [int(digit) for digit in reversed(made[22][1])]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    assert rows_by_id[27].text == f"{LONG_TEXT} {made[21][2]}"
    assert rows_by_id[28].text == f"4111111111111112 {made[22][1]}"


def test_entity_variants_map_to_same_surrogate(made):
    assert (
        len({re.sub(r"\D", "", phone)[-10:] for phone in (*made[20][:2], made[24][1])})
        == 1
    )
    assert (
        made[21][0].lower() == made[21][1]
        and made[22][0].replace(" ", "") == made[22][1]
    )
    maria, lopez, _, _, lopez_again, maria_upper = made[23]
    assert (
        lopez == lopez_again == made[24][0] != "Lopez" and maria_upper == maria.upper()
    )


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(rewritten, made):
    spaced, compact, belgian = made[29]
    assert spaced.replace(" ", "") == compact and (compact[:2], belgian[:2]) == (
        "GB",
        "BE",
    )
    assert shape({row.doc_id: row.text for row in rewritten}[29]) == shape(TEXTS[29])
    for iban in made[29]:
        rotated = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
        assert iban not in TEXTS[29]


def test_equivalent_ipv6_notations_preserve_format_and_map_to_same_address(made):
    compressed, padded, other, link_local = map(IPv6Address, made[30])
    assert compressed == padded != other and link_local.is_link_local
    assert re.fullmatch(
        "2001:0[1-9A-F]{3}:0:0:0000:0:00[1-9A-F]{2}:[1-9A-F]", made[30][1]
    )
    assert not any(surrogate in TEXTS[30] for surrogate in made[30])


def test_name_surrogates_preserve_gender_and_script(made):
    maria, _, john, oneill, *_ = made[23]
    olga, petrova, ivan, petrov, nikos, pappas = made[25]
    for name, script, gender in (
        (maria, "latin", "female"),
        (john, "latin", "male"),
        (olga, "cyrillic", "female"),
        (ivan, "cyrillic", "male"),
        (nikos, "greek", "male"),
    ):
        assert name in GIVEN_NAMES[script, gender] and name not in TEXTS[23] + TEXTS[25]
    assert re.fullmatch("[А-Я][а-я]{3}ова", petrova) and re.fullmatch(
        "[А-Я][а-я]{3}ов", petrov
    )
    assert re.fullmatch("[Α-Ω][α-ω]{3}άς", pappas) and shape(oneill) == "A'Aaaaa"


def test_replaces_all_parts_of_full_names(rewritten, made):
    texts = {row.doc_id: row.text for row in rewritten}
    assert texts[32] == "{} {} wrote to {} {}, {} F. {} and {} van der {}.".format(
        *made[32]
    )
    assert texts[33] == "Mr. {} {} {} met Mrs. Dr. {} {}-{}. Then {} left.".format(
        *made[33]
    )
    assert texts[34] == "{}, {}; Hello, Maria".format(*made[34])
    assert texts[36] == "{0} {1} left in May, and {1} rang {3}.".format(*made[36])
    assert not any(
        surrogate in TEXTS[doc_id]
        for doc_id in (33, 34, 36)
        for surrogate in made[doc_id]
    )
    assert not {"Anderson", "Sharma", "Kennedy", "Berg"} & set(made[32])
    assert re.fullmatch(r"02\d \d{4} \d{4}", made[36][3]) and len(made[37]) == 8000
    tobiah, _, marsh, ysolde, *_, marsh_again = made[33]
    assert (tobiah[-1], ysolde[-1], marsh) == ("o", "a", marsh_again)


def test_inflected_name_surrogates_preserve_grammatical_case(made):
    ivan, petrov, anna, smirnova, *inflected = made[35]
    assert inflected == [
        f"{ivan}а",
        f"{petrov}а",
        f"{anna[:-1]}ой",
        f"{smirnova[:-1]}ой",
    ]
    assert anna[-1] == "а" and ivan[-1] != "й" and [ivan, petrov] == made[25][2:4]


def test_loads_given_names_from_lookup_table(spark):
    rows = [(name, "latin", "female") for name in ("Ngozi", "Adaeze", "Adaeze", None)]
    names = collect_given_names(
        small_table(spark, rows, "name string, script string, gender string")
    )
    text = (
        replace_personal_data(documents(spark, [(1, "Ngozi Obi")]), "key", names)
        .first()
        .text
    )
    assert text.startswith("Adaeze ") and "Obi" not in text


def test_handles_pii_free_edge_case_and_duplicate_rows(rewritten):
    rows = [(row.doc_id, row.text) for row in rewritten]
    assert len(rows) == len(ROWS)
    assert {
        *enumerate(EDGE_CASE_TEXTS),
        (26, TEXTS[26]),
        (31, TEXTS[31]),
        (None, "plain"),
    } <= set(rows)
    assert [text for _, text in rows].count(dict(rows)[24]) == 3


def test_surrogates_are_determined_by_hmac_key(spark, made):
    docs = documents(spark, [(1, "4111111111111111")])
    assert replace_personal_data(docs, "test key").first().text == made[22][1]
    assert replace_personal_data(docs, "other key").first().text != made[22][1]
    for key in (b"short", b"long" * 40):
        digest = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()[0]
        assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_surrogates_remain_unique_in_small_value_space(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS_IN_FORMAT", 2)
    addresses = [".".join(str(number)) for number in range(1111, 3000)]
    names = [
        f"{consonant}{vowel}" for consonant in "BCDFGHJKLMNPRSTVWZ" for vowel in "aeiou"
    ]
    texts = [*addresses, *(f"Mr {name}" for name in names), *[addresses[0]] * 500]
    result = replace_personal_data(
        documents(spark, enumerate(texts)), "test key"
    ).collect()
    unique_surrogates = {row.replacements[0].surrogate for row in result}
    assert len(unique_surrogates) == len(addresses) + len(
        names
    ) and not unique_surrogates & {*addresses, *names}
    assert sum(
        shape(surrogate) == "9.9.9.9" for surrogate in unique_surrogates
    ) > 0.8 * len(addresses)
