"""PII and secret detection using Spark's built-in regular expression functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Barbara Carmen Catherine Claudia Elizabeth Emily Emma Fatima Giulia Ingrid
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika
        Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Christopher Daniel David Diego François George Giovanni
        Hans Jacques James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel
        Mohammed Paul Peter Philippe Pierre Rahul Richard Robert Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Юлия""".split(),
    (
        "cyrillic",
        "male",
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел
        Сергей""".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, which indicate that a name follows.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Señor Señora".split()

# English street address suffixes.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()


@dataclass(frozen=True)
class EntityType:
    """The regexes for an entity type. ``lead`` and ``tail`` match its non-identifying prefix and suffix."""

    pattern: str
    lead: str = ""
    tail: str = ""


_ALPHANUMERIC = r"\p{LC}\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_API_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|xox[abp]-|sk_live_|sk-)"
_JWT = r"eyJ[\w-]{8,1024}+(?:\.[\w-]{8,}+){2}"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:=|:(?= ?\S{0,64}[\d"'])) ?["']?"""
_NAME = r"\p{Lu}(?:'\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}+"
_TITLE = f"(?:{'|'.join(TITLES)})"

# In order of precedence.
ENTITY_TYPES = {
    "email": EntityType(
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}",
        tail=r"\.[^.]+",
    ),
    "secret": EntityType(
        rf"""{_API_KEY_PREFIX}[\w-]{{16,}}+|{_JWT}|{_SECRET_ASSIGNMENT}[^\s"',;]{{6,}}+""",
        lead=f"(?:{_SECRET_ASSIGNMENT})?(?:{_API_KEY_PREFIX}|eyJ)?",
    ),
    "iban": EntityType(r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    "card": EntityType(r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"),
    "ssn": EntityType(r"\d{3}-\d{2}-\d{4}"),
    "ip": EntityType(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    # Global, unique local and link-local addresses, in full or compressed form.
    "ipv6": EntityType(
        rf"[23fF]\p{{XDigit}}{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        lead=_HEXTET,
    ),
    # The hyphenated form must contain a letter, to distinguish a MAC address from a sequence of numbers.
    "mac": EntityType(
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?=-[\d-]{0,13}[a-fA-F])(?:-\p{XDigit}{2}){5})"
    ),
    "phone": EntityType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,13}|[2-9]\d{2}-\d{4}",
        lead=r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
    ),
    "street": EntityType(
        rf"[1-9]\d{{0,4}}[A-Za-z]? (?:{_NAME} ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
        tail=r" \w+",
    ),
    "given_name": EntityType(
        "|".join(name for names in GIVEN_NAMES.values() for name in names)
    ),
    # These surname suffixes indicate gender.
    "surname": EntityType(
        _NAME, tail="(?<=..)(?:ova|eva|ska|ski|ов|ова|ев|ева|ин|ина|ский|ская|ος|ου|ης)"
    ),
}
NAME_ENTITY_TYPES = ("given_name", "surname")

_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++[. -])(?:{_TITLE}\.?|{ENTITY_TYPES['given_name'].pattern})"
    rf"(?:[ -](?:(?:van|von|de|der|del|da|di) ){{0,2}}{_NAME}){{1,3}}"
)
_STRUCTURED_ENTITY = "|".join(
    entity_type.pattern
    for name, entity_type in ENTITY_TYPES.items()
    if name not in NAME_ENTITY_TYPES
)
_OPENING = f"(?<![{_ALPHANUMERIC}])(?:{_STRUCTURED_ENTITY}|"
_CLOSING = f")(?![{_ALPHANUMERIC}])"


def detect_entities(text: Column) -> Column:
    """Return a struct of a text's entity ``mentions`` and the ``gaps`` around them, or null if it has none.

    A person's name is a title or a known given name followed by capitalised words. Each word of the name
    is a separate mention wherever it occurs in the text, so a later standalone surname is also detected.
    """

    def split_on_pattern(pattern: Column) -> Column:
        return struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        )

    def rescan_with_names(matches: Column) -> Column:
        full_names = array_join(
            F.filter(matches, lambda mention: mention.rlike(f"^{_PERSON}$")), " "
        )
        name_parts = array_except(
            regexp_extract_all(full_names, lit(_NAME), 0), lit(TITLES)
        )
        pattern = concat(
            lit(_OPENING), concat_ws("|", name_parts, lit("(?!)")), lit(_CLOSING)
        )
        return when(size(matches) > 0, _let(pattern, split_on_pattern))

    return _let(
        regexp_extract_all(text, lit(_OPENING + _PERSON + _CLOSING), 0),
        rescan_with_names,
    )


def classify_mention(mention: Column) -> Column:
    """Return the ``ENTITY_TYPES`` key for a mention found by :func:`detect_entities`."""
    return coalesce(
        *(
            when(mention.rlike(f"^(?:{entity_type.pattern})$"), name)
            for name, entity_type in ENTITY_TYPES.items()
        )
    )


def build_masking_edits(text: Column) -> Column:
    """Build the (``keep``, ``delete``, ``insert``) edits that replace each mention with a tag such as ``<EMAIL>``."""

    def build_edits(detected: Column) -> Column:
        def build_edit(mention: Column, index: Column) -> Column:
            tag = concat(lit("<"), upper(classify_mention(mention)), lit(">"))
            keep_length = length(get(detected["gaps"], index))
            delete_length = length(mention)
            return struct(
                keep_length.alias("keep"),
                delete_length.alias("delete"),
                tag.alias("insert"),
            )

        return transform(detected["mentions"], build_edit)

    return _let(detect_entities(text), build_edits)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so the optimizer cannot duplicate its expression."""
    return transform(array(value), func)[0]
