"""Column expressions for detecting PII mentions in text.

A person is detected by a title, a known given name before a capitalised word, or a known family name after one.
Every occurrence of any part of that name in the same text then counts as a mention, so a later "Smith" is linked to
an earlier "Mary Smith".
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitloom.llm.pii_names import (
    DETECTED_FAMILY_NAMES,
    DETECTED_GIVEN_NAMES,
    NOT_GIVEN_NAMES,
)
from visitloom.llm.pii_patterns import (
    FAMILY_NAMES,
    IDENTIFIER_FORMATS,
    GIVEN_NAMES,
    GROUPED_KINDS,
    IDENTIFIER_HINT_PATTERN,
    KEY_PREFIX,
    TITLES,
)

NAME = "name"


def _build_alternation(word_lists: Iterable[str]) -> str:
    """Build a regex alternation of the words, grouped by first letter so only words with that initial are tried."""
    by_initial = groupby(
        sorted(set(" ".join(word_lists).replace("/", " ").split())),
        lambda word: word[0],
    )
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in words)})"
        for initial, words in by_initial
    )
    return f"(?:{'|'.join(branches)})"


def _given_names_pattern(*genders: str) -> str:
    name_lists = (
        names
        for (script, gender), names in GIVEN_NAMES.items()
        if gender in genders and script != "Han"
    )
    return _build_alternation(
        [*name_lists, *(DETECTED_GIVEN_NAMES[gender] for gender in genders)]
    )


_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_CAPITALISED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,3}"
_HAN_NAME = rf"[{FAMILY_NAMES['Han'].replace(' ', '')}]\p{{IsHan}}{{1,2}}"
_INITIAL = r"(?:\p{Lu}\. )?"
_GIVEN = _given_names_pattern("female", "male")
_FAMILY = _build_alternation(
    [
        DETECTED_FAMILY_NAMES,
        *(names for script, names in FAMILY_NAMES.items() if script != "Han"),
    ]
)
_BY_TITLE = rf"(?:{_TITLE})\.? (?:{_CAPITALISED} )?{_INITIAL}{_CAPITALISED}"
_BY_GIVEN_NAME = (
    rf"(?:{_GIVEN} ){{1,4}}{_INITIAL}(?!(?:{_TITLE})\.? \p{{Lu}}){_CAPITALISED}"
)
# In "Invite Martin Quill", Martin is a given name rather than a family name, so "Invite" must not match as a name.
_BY_FAMILY_NAME = (
    rf"(?!{_build_alternation([NOT_GIVEN_NAMES])} ){_CAPITALISED}(?! {_GIVEN} {_INITIAL}{_CAPITALISED})(?: \p{{Lu}}\.)?"
    rf"(?: (?={_FAMILY}(?!\p{{L}})){_CAPITALISED}){{1,3}}"
)
# The lookaheads are cheap prefilters that reject most words before the alternations are tried.
_SPELLED_PERSON = (
    rf"(?={_CAPITALISED}\.? \p{{Lu}})(?<!\p{{L}})(?:{_BY_TITLE}|(?={_CAPITALISED} )"
    rf"(?:{_BY_GIVEN_NAME}|{_BY_FAMILY_NAME}))(?!\p{{L}})"
)
_HAN_PERSON = rf"{_HAN_NAME}(?=\p{{IsHan}})(?:{_TITLE})"
_PERSON = f"{_SPELLED_PERSON}|{_HAN_PERSON}"
_FORMS = "|".join(
    f"(?:{fmt.lead})(?:{fmt.value})(?:{fmt.tail})" for fmt in IDENTIFIER_FORMATS
)
_IDENTIFIER = rf"(?<![A-Za-z0-9])(?![a-z]++[,.]?\s[^=:])(?:{_FORMS})(?![A-Za-z0-9])"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains any PII mention, or false if it is null."""
    # A regex that starts with a character class scans ten times faster than one that starts with a lookaround.
    has_identifier = (
        text.rlike(IDENTIFIER_HINT_PATTERN) | text.rlike(KEY_PREFIX)
    ) & text.rlike(_IDENTIFIER)
    has_person = text.rlike(rf"\p{{Lu}}(?<=(?={_SPELLED_PERSON}).)") | text.rlike(
        f"[一-鿿](?<=(?={_HAN_PERSON}).)"
    )
    return F.coalesce(has_identifier | has_person, F.lit(False))


def name_parts(text: Column) -> Column:
    """Extract the parts of each person name in the text as structs of `word`, `role` and `gender`."""
    person_names = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0))
    return F.flatten(F.transform(person_names, _split_person_name))


def mention_pattern(parts: Column) -> Column:
    """Build the regex that matches all mentions in a text, given its `name_parts`."""
    longest_first = F.sort_array(F.array_distinct(parts["word"]), asc=False)
    word_start = r"(?:(?=\p{Lu})(?<![\p{Lu}\p{Ll}])|(?=\p{IsHan}))"
    word_end = r"(?:(?!\p{Ll})|(?<=\p{IsHan}))"
    names_pattern = F.concat(
        F.lit(f"|{word_start}(?:"),
        F.array_join(longest_first, "|"),
        F.lit(f"){word_end}"),
    )
    return F.concat(
        F.lit(_IDENTIFIER), F.when(F.size(parts) > 0, names_pattern).otherwise("")
    )


def parse_mention(mention: Column, parts: Column) -> Column:
    """Parse a mention into its `kind`, `lead`, `written` value and `tail`, plus `role` and `gender` for names."""
    part = F.get(parts, (F.array_position(parts["word"], mention) - 1).cast("int"))
    empty = F.lit("")
    name = _mention_struct(NAME, empty, mention, empty, part["role"], part["gender"])
    parsed = F.when(part.isNotNull(), name).otherwise(
        _mention_struct("other", empty, mention, *[empty] * 3)
    )
    for fmt in reversed(IDENTIFIER_FORMATS):
        anchored_pattern = rf"\A({fmt.lead})({fmt.value})({fmt.tail})\z"
        captures = (
            F.regexp_extract(mention, anchored_pattern, group) for group in (1, 2, 3)
        )
        identifier = _mention_struct(fmt.kind, *captures, empty, empty)
        parsed = F.when(mention.rlike(anchored_pattern), identifier).otherwise(parsed)
    return parsed


def canonicalize(kind: Column, raw_value: Column) -> Column:
    """Normalize formatting and case so that all mentions of an entity have the same value."""
    return (
        F.when(kind.isin(*GROUPED_KINDS), F.regexp_replace(raw_value, "[^0-9A-Z]", ""))
        .when(kind.isin("email", "ipv6", "mac"), F.lower(raw_value))
        .otherwise(raw_value)
    )


def _mention_struct(kind: str, *fields: Column) -> Column:
    names = ("kind", "lead", "written", "tail", "role", "gender")
    return F.struct(
        *(
            field.alias(name)
            for name, field in zip(names, (F.lit(kind), *fields), strict=True)
        )
    )


def _split_person_name(person: Column) -> Column:
    without_title = F.regexp_replace(
        person, rf"^(?:{_TITLE})\.? |(?=\p{{IsHan}})(?:{_TITLE})$", ""
    )
    words = F.regexp_extract_all(without_title, F.lit(f"{_CAPITALISED}|{_HAN_NAME}"), 0)
    gender = F.lit("unknown")
    for label in ("male", "female"):
        titles = "|".join(TITLES[label])
        gender_pattern = rf"^(?:{titles})\.? |(?=\p{{IsHan}})(?:{titles})$|(?:^| )(?:{_given_names_pattern(label)}) "
        gender = F.when(person.rlike(gender_pattern), label).otherwise(gender)

    def build_name_part(word: Column, index: Column) -> Column:
        role = (
            F.when(word.rlike(r"\p{IsHan}"), "full")
            .when(index == F.size(words) - 1, "family")
            .otherwise("given")
        )
        return F.struct(word.alias("word"), role.alias("role"), gender.alias("gender"))

    return F.transform(words, build_name_part)
