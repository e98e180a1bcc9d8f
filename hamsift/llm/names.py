"""Spark SQL expressions for detecting person names.

A full name is a title or a known given name followed by initials, particles and capitalised words.
List entries may also use the inverted "Family, Given" form. Each word of a detected name is then
treated as a name throughout that text, including its inflected Russian forms. Initials and particles
are left unchanged, and scripts without letter case are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NameLists = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: NameLists = {
    (
        "latin",
        "female",
    ): """
        Aisha Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Deborah
        Elena Elizabeth Emily Emma Fatima Francesca Giulia Hannah Isabel Jane Jennifer Jessica Julia
        Karen Katarzyna Laura Linda Lucía Margaret Maria Marie Mary Melissa Michelle Monika Nancy
        Nicole Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sophie Stephanie Susan Yuki
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher
        Daniel David Edward François George Giuseppe Hans Hiroshi Jacques James Jason Javier John
        Jonathan José Joseph Joshua Juan Jürgen Kevin Klaus Luis Manuel Marco Matthew Michael Miguel
        Mohammed Paul Peter Pierre Piotr Rahul Richard Robert Stefan Steven Thomas Timothy William
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Capped because the names are embedded in the query plan.
MAX_GIVEN_NAMES = 20_000

TITLES = {
    "female": ("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Sra"),
    "male": ("Herr", "Monsieur", "Mr"),
    None: ("Dr", "Prof"),
}
_PARTICLES = "al bin da de del della den der di dos du la le van von zu".split()
# Words that would otherwise be mistaken for the family name in "Family, Given".
_GREETINGS = (
    "Best Bye Cheers Hello Hey Hi Love No Please Regards Sorry Thanks Well Yes".split()
)
_MONTHS = "March April May June August".split()
# Russian case endings for given names, keyed by the nominative ending they replace.
_RUSSIAN_CASE_ENDINGS = {
    "а": ("е", "и", "ой", "у", "ы"),
    "й": ("е", "ем", "и", "ю", "я"),
    "я": ("е", "ей", "и", "ю"),
    "": ("а", "е", "ом", "у"),
}
_DECLINED_FAMILY_NAME = "^(.{2,}(?:[оеё]в|ин))(?:[аеуы]|ой|ым|ых)$"

_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_WORD = rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]{{1,39}}+{_END}"


def _build_trie_pattern(words: Iterable[str]) -> str:
    """Build a trie regex that merges common prefixes, so matching stays fast for long word lists."""
    branches = [
        (
            re.escape(prefix) + _build_trie_pattern(word[1:] for word in group)
            if prefix
            else ""
        )
        for prefix, group in groupby(
            sorted(set(words), reverse=True), lambda word: word[:1]
        )
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


_TITLE = _build_trie_pattern(title for titles in TITLES.values() for title in titles)
_DATE = rf"(?<=\b(?:[Ii]n|[Ss]ince|[Uu]ntil) ){_build_trie_pattern(_MONTHS)}{_END}(?! \p{{Lu}})"
NAME_WORD = rf"{_START}(?!{_DATE}){_WORD}"


def collect_given_names(names_df: DataFrame) -> NameLists:
    """Collect name lists from a DataFrame with ``name``, ``script`` and ``gender`` columns.

    Rows containing nulls and names that are not a single word are dropped. A name that appears in
    several lists is assigned to the first in alphabetical order.
    """
    normalised = names_df.select(
        F.initcap("name").alias("name"), "script", "gender"
    ).dropna()
    first_group = F.min(F.struct("script", "gender"))
    distinct_names = (
        normalised.filter(F.col("name").rlike(f"^{_WORD}$"))
        .groupBy("name")
        .agg(first_group)
    )
    rows = distinct_names.limit(MAX_GIVEN_NAMES + 1).collect()
    name_lists = {}
    if len(rows) > MAX_GIVEN_NAMES:
        raise ValueError(f"there are more than {MAX_GIVEN_NAMES:,} given names")
    for name, group in sorted(rows):
        name_lists.setdefault(tuple(group), []).append(name)
    return name_lists


def lookup(table: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(table)), "map<string, string>"), key
    )


def extract_full_names(text: Column, given_names: NameLists) -> Column:
    """Extract full names, including titles. A single repeated word does not count as a name."""
    known_names = [name for names in given_names.values() for name in names]
    given_name = rf"{_build_trie_pattern([*known_names, *map(str.upper, known_names)])}(?:-{_WORD})?"
    compound_name = rf"(?!{_TITLE}{_END}){_WORD}(?:-{_WORD})?"
    next_part = rf"(?: (?:\p{{Lu}}\. ?){{0,3}}(?:{_build_trie_pattern(_PARTICLES)} ){{0,2}}{compound_name})"
    natural_order = (
        rf"(?:{_TITLE}\.?(?: {_TITLE}\.?){{0,2}}|{given_name}){next_part}{{1,4}}"
    )
    entry_end = r"(?=$|[\n\r\t;]| \(| \p{Lu}\.)"
    inverted_order = rf"(?!{_build_trie_pattern(_GREETINGS)},){compound_name}, {given_name}{entry_end}"
    not_repeated = r"(?=([\p{L}'’-]{1,82}+)[.,]? (?!\1(?!\p{L})))"
    return F.regexp_extract_all(
        text, F.lit(f"{_START}{not_repeated}(?:{natural_order}|{inverted_order})"), 0
    )


def name_parts(full_names: Column) -> Column:
    """Extract each ``word`` of the names, and also emit given names with their title's ``gender``."""
    lines = F.array_join(full_names, "\n")
    not_title = rf"(?!{_TITLE}{_END})"

    def extract_words(gender: str | None) -> Column:
        titled_name = rf"{_build_trie_pattern(TITLES[gender])}\.?(?: {_TITLE}\.?)* {not_title}({_WORD}) "
        pattern = _START + (titled_name if gender else f"{not_title}({_WORD})")
        label = F.lit(gender).cast("string").alias("gender")
        words = F.regexp_extract_all(lines, F.lit(pattern), 1)
        return F.transform(words, lambda word: F.struct(word.alias("word"), label))

    return F.concat(*map(extract_words, TITLES))


def _declension_ending(name: str) -> str | None:
    return (
        next(filter(name.endswith, _RUSSIAN_CASE_ENDINGS))
        if re.fullmatch("[а-яё]+", name)
        else None
    )


def declension_groups(names: Collection[str]) -> list[list[str]]:
    """Group lowercase names by declension, or return one group if any would be a singleton."""
    groups: dict[str | None, list[str]] = {}
    for name in names:
        groups.setdefault(_declension_ending(name), []).append(name)
    return [*groups.values()] if min(map(len, groups.values())) > 1 else [[*names]]


def base_form(word: Column, given_names: NameLists) -> Column:
    """Normalise a name by lowercasing it and removing any Russian case inflection."""
    known_names = [name.lower() for names in given_names.values() for name in names]
    declinable = {
        name: _declension_ending(name)
        for name in known_names
        if _declension_ending(name) is not None
    }
    lemma_by_form = {
        name.removesuffix(ending) + case_ending: name
        for name, ending in declinable.items()
        for case_ending in _RUSSIAN_CASE_ENDINGS[ending]
    }
    lowercased = F.lower(word)
    given_name = lookup(lemma_by_form | dict(zip(declinable, declinable)), lowercased)
    lemma = F.coalesce(
        given_name, F.regexp_replace(lowercased, _DECLINED_FAMILY_NAME, "$1")
    )
    return F.when(word.rlike(r"^\p{IsCyrillic}"), lemma).otherwise(lowercased)


def inflect_like(word: Column, base: Column, other_base: Column) -> Column:
    """Inflect ``other_base`` with the ending that distinguishes ``word`` from its ``base_form``."""

    def stem(name: Column) -> Column:
        return F.regexp_replace(name, f"[{''.join(_RUSSIAN_CASE_ENDINGS)}]$", "")

    ending = F.substr(F.lower(word), F.length(stem(base)) + 1)
    return F.when(F.lower(word) == base, other_base).otherwise(
        F.concat(stem(other_base), ending)
    )
