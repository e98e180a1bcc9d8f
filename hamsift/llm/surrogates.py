"""Pseudonymise personal data (PII) with keyed surrogates, using only Spark SQL.

Surrogates preserve the kind and format of the original: digits map to digits, vowels map to vowels
of the same script, and separators, case, country codes, top-level domains and gendered endings are
unchanged. Card numbers and IBANs get valid check digits. A listed given name maps to another of the
same script and gender, in the same grammatical case; other names take their gender from the title.

Each entity maps to one surrogate across the corpus, regardless of spelling, so references to the
same person still match. Surrogates are generated with HMAC-SHA256 and regenerated if they collide
with a real entity or another entity's surrogate, so distinct entities stay distinct.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.entities import (
    normalize_entity,
    iban_remainder,
    classify_mention,
    luhn_remainder,
    mention_pattern,
)
from hamsift.llm.names import (
    GIVEN_NAMES,
    NameLists,
    base_form,
    declension_groups,
    inflect_like,
    lookup,
    name_parts,
    extract_full_names,
)
from hamsift.llm.tables import join_to_texts
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

# Format-preserving attempts allowed before a surrogate is lengthened until it no longer collides.
DRAWS_IN_FORMAT = 12

# Replacement alphabet for each character class; the first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиіоуыэюя]": "аеиоу",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭林何高罗",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Excludes zero, which would shorten a group of an IPv6 address.
_HEX_ALPHABETS = {"[0-9a-f]": "123456789abcdef"}

# Endings for generated Latin-script given names.
_GENDERED_ENDINGS = {"female": "a", "male": "o"}

# Three capture groups per entity kind: preserved prefix, part to replace, preserved suffix.
_ENTITY_PART_PATTERNS = {
    "email": r"^()(.*)(\.[^.]+)$",
    "phone": r"^([17]|\d\d)(\d*)()$",
    "card": r"^(\d)(\d*)\d()$",
    "social_security": r"^()(.*)()$",
    "iban": r"^(..\d\d)(.*)()$",
    "name": r"^()(.{2,}?)(ov[aá]?|eva?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[αάηή]ς?|)$",
}


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def given_name_cycle(key: bytes, given_names: NameLists) -> dict[str, str]:
    """Map each given name one-to-one to its successor in a keyed ordering of its list."""
    cycle = {}
    for names in given_names.values():
        lowercase_names = {name.lower() for name in names}
        if len(lowercase_names) < 2 or lowercase_names & cycle.keys():
            raise ValueError(
                "each list needs two names, and no name may be in two lists"
            )
        for group in declension_groups(lowercase_names):
            ordered = sorted(
                group, key=lambda name: hmac.digest(key, name.encode(), "sha256")
            )
            cycle |= zip(ordered, [*ordered[1:], ordered[0]])
    return cycle


def _scramble(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    def replace_char(char: Column, i: Column) -> Column:
        matches = (
            F.when(char.rlike(pattern), chars) for pattern, chars in alphabets.items()
        )
        alphabet = F.coalesce(*matches, char)
        offset = F.pmod(F.xxhash64(seed, i), F.length(alphabet)).cast("int")
        return F.substring(alphabet, offset + 1, 1)

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _generate_ip_surrogate(entity: Column, seed: Column, length_factor: int) -> Column:
    if length_factor > 1:
        groups = (F.substring(seed, 4 * i + 1, 4) for i in range(6))
        return F.concat_ws(":", F.lit("2001:db8"), *groups)

    def generate_octet(digits: Column, i: Column) -> Column:
        min_values = F.lit([1, 10, 100])
        range_sizes = F.lit([9, 90, 155])
        range_idx = F.length(digits) - 1
        return (
            min_values[range_idx] + F.pmod(F.xxhash64(seed, i), range_sizes[range_idx])
        ).cast("string")

    ipv4 = F.array_join(F.transform(F.split(entity, r"\."), generate_octet), ".")
    ipv6 = F.overlay(
        _scramble(entity, seed, _HEX_ALPHABETS), F.substring(entity, 1, 4), 1
    )
    return F.when(entity.contains(":"), ipv6).otherwise(ipv4)


def _propose_surrogates(entities: DataFrame, key: bytes, draw: int) -> DataFrame:
    """Generate a candidate ``surrogate`` for each entity on attempt number ``draw``."""
    kind, entity, seed, scrambled = map(F.col, ("kind", "entity", "seed", "drawn"))
    length_factor = max(draw - DRAWS_IN_FORMAT + 2, 1)
    prefix, body, suffix = (
        F.regexp_replace(entity, lookup(_ENTITY_PART_PATTERNS, kind), f"${group}")
        for group in (1, 2, 3)
    )
    luhn_digit = (10 - luhn_remainder(F.concat(scrambled, F.lit("0")))) % 10
    iban_checksum = F.format_string(
        "%02d", 98 - iban_remainder(F.overlay(scrambled, F.lit("00"), 3))
    )
    ending = F.when(
        scrambled.rlike("[a-z]$"), lookup(_GENDERED_ENDINGS, F.col("gender"))
    )
    surrogate = (
        F.when(
            kind == "ip_address", _generate_ip_surrogate(entity, seed, length_factor)
        )
        .when(kind == "card", F.concat(scrambled, luhn_digit.cast("string")))
        .when(kind == "iban", F.overlay(scrambled, iban_checksum, 3))
        .when(
            ending.isNotNull(),
            F.concat(F.regexp_replace(scrambled, "[aeiou]$", ""), ending),
        )
        .otherwise(scrambled)
    )
    return (
        entities.withColumn(
            "seed", hmac_sha256(key, F.concat_ws(":", F.lit(draw), kind, entity))
        )
        .withColumn(
            "drawn",
            F.concat(prefix, _scramble(F.repeat(body, length_factor), seed), suffix),
        )
        .select("kind", "entity", "n_rows", "gender", surrogate.alias("surrogate"))
    )


def _assign_surrogates(
    entities: DataFrame,
    key: bytes,
    given_names: NameLists,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each entity a ``surrogate`` that is unique within its kind."""
    cycle = given_name_cycle(key, given_names)
    mapped = entities.withColumn("surrogate", lookup(cycle, F.col("entity")))
    assigned = [mapped.filter("surrogate IS NOT NULL")]
    pending = mapped.filter("surrogate IS NULL")
    originals = entities.select("kind", F.col("entity").alias("surrogate"))
    join_keys = ["kind", "surrogate"]
    for attempt in count():
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        candidates = persist(_propose_surrogates(pending, key, attempt))
        # The smallest entity wins a collision. Reserved values use "", which always sorts first.
        reserved = reduce(
            DataFrame.union, (df.select(join_keys) for df in assigned), originals
        )
        conflicts = reserved.join(candidates, join_keys, "left_semi").withColumn(
            "entity", F.lit("")
        )
        combined = candidates.select(*join_keys, "entity").union(conflicts)
        winners = combined.groupBy(join_keys).agg(F.min("entity").alias("winner"))
        is_accepted = (F.col("entity") == F.col("winner")) & ~F.col("surrogate").isin(
            list(cycle)
        )
        resolved = persist(
            candidates.join(winners, join_keys)
            .withColumn("won", is_accepted)
            .drop("winner")
        )
        assigned.append(resolved.filter("won").drop("won"))
        pending = resolved.filter("NOT won")


def _format_surrogate(
    mention: Column, kind: Column, entity: Column, surrogate: Column
) -> Column:
    """Match the mention's format (numbers and codes) or capitalisation (names and emails)."""
    template = F.regexp_replace(mention, r"(?!(?<=:0{0,3})0)\w", "#")
    surrogate_chars = F.translate(surrogate, ".:", "")

    def fill_placeholder(char: Column, i: Column) -> Column:
        n_remaining = F.regexp_count(
            F.substring(template, i + 1, F.length(mention)), F.lit("#")
        )
        replacement = F.substring(surrogate_chars, -n_remaining, 1)
        cased = F.when(mention.rlike("[A-Z]"), F.upper(replacement)).otherwise(
            replacement
        )
        return F.when(char == "#", cased).otherwise(char)

    def match_case(char: Column, i: Column) -> Column:
        is_upper = F.substring(mention, i + 1, 1).rlike(r"\p{Lu}") | ~mention.rlike(
            r"\p{Ll}"
        )
        return F.when(is_upper, F.upper(char)).otherwise(char)

    fits_template = ~kind.isin("name", "email") & (
        F.length(surrogate) == F.length(entity)
    )
    chars = F.when(
        fits_template, F.transform(F.split(template, ""), fill_placeholder)
    ).otherwise(F.transform(F.split(surrogate, ""), match_case))
    return F.coalesce(F.array_join(chars, ""), mention).alias("surrogate")


def _classify_mentions(doc_mentions: DataFrame, given_names: NameLists) -> DataFrame:
    """Return one row per mention with its ``kind`` and ``entity``, both empty if it is not PII."""
    mention = F.col("mention")
    kind = F.col("kind")
    entity = F.col("entity")
    name_words = doc_mentions.select("row", F.inline(name_parts(F.col("people"))))
    name_entities = name_words.groupBy(
        "row", base_form(F.col("word"), given_names).alias("entity")
    ).agg(F.max("gender").alias("gender"), F.lit(True).alias("is_part"))
    base_name = F.when(kind == "name", base_form(mention, given_names))
    is_pii = F.when(kind == "name", F.col("is_part")).otherwise(kind.isNotNull())
    has_names = (F.size("people") > 0).alias("names_people")
    return (
        doc_mentions.select(
            "row", has_names, F.posexplode("mentions").alias("position", "mention")
        )
        .withColumn("kind", classify_mention(mention))
        .withColumn("entity", base_name.otherwise(normalize_entity(mention, kind)))
        .join(name_entities.hint("shuffle_hash"), ["row", "entity"], "left")
        .withColumn("entity", F.when(is_pii, entity).otherwise(""))
        .withColumn("kind", F.when(is_pii, kind).otherwise(""))
    )


def replace_personal_data(
    docs: DataFrame, key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Return ``doc_id``, the rewritten ``text`` and the ordered ``replacements`` for each row.

    Each replacement has a ``kind`` (name, email, phone, card, iban, ip_address, social_security)
    and a ``surrogate``; the original is not returned. Surrogates are deterministic for a given
    ``key``, except for those regenerated after a collision, where the entity that sorts first wins.
    The key appears in the query plan, so treat Spark's event logs as equally secret. Given names
    are permuted among themselves, so only their surrogates may equal a real entity. If a format's
    values are exhausted, the surrogate is lengthened, and an IP address becomes uncompressed IPv6.

    Null and empty texts are returned unchanged. Duplicate rows and rows with a null id are
    rewritten like any other. Long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = F.col("text")
    mention = F.col("mention")
    kind = F.col("kind")
    texts = docs.select(
        F.struct("doc_id", F.xxhash64(text).alias("version")).alias("row"), text
    )
    matches = F.regexp_extract_all(
        text, mention_pattern(F.size("people") > 0), 0
    ).alias("mentions")
    with temporary_tables(docs.sparkSession) as persist:
        with_names = texts.withColumn("people", extract_full_names(text, given_names))
        mentions = persist(
            _classify_mentions(
                persist(with_names.select("row", "people", matches)), given_names
            )
        )
        gender = F.max("gender").alias("gender")
        counts = persist(mentions.groupBy("kind", "entity").agg(row_count(), gender))
        assigned = _assign_surrogates(
            counts.filter(kind != ""), key.encode(), given_names, persist
        )
        entity = F.col("entity")
        surrogate = F.col("surrogate")
        inflected = F.when(
            kind == "name", inflect_like(mention, entity, surrogate)
        ).otherwise(surrogate)
        edit = F.struct(
            "position", kind, _format_surrogate(mention, kind, entity, surrogate)
        )
        edits = stage(
            salted_join(
                mentions,
                assigned.drop("gender"),
                ["kind", "entity"],
                "left",
                sizes=counts,
            )
            .withColumn("surrogate", inflected)
            .groupBy("row", "names_people")
            .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        )

    pattern = mention_pattern(F.col("names_people"))
    segments = F.zip_with(
        F.split(text, pattern),
        "edits.surrogate",
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    rewritten = F.when(F.isnull("edits"), text).otherwise(F.array_join(segments, ""))
    applied_edits = F.filter(
        F.coalesce("edits", F.array()), lambda edit: edit.kind != ""
    )
    return join_to_texts(texts, edits, "left", "row").select(
        "row.doc_id",
        rewritten.alias("text"),
        F.transform(applied_edits, lambda edit: edit.dropFields("position")).alias(
            "replacements"
        ),
    )
