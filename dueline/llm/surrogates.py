"""Pseudonymisation of personal data (PII) with keyed surrogates, using only DataFrame functions.

Each mention is normalised to an *identity*: its letters and digits, without formatting, case, country
code or gender suffix. For each distinct identity, candidates are generated from an HMAC by replacing
each character with one from the same alphabet. The first candidate that collides with neither a real
value in the corpus nor another identity's surrogate is selected, then formatted like each mention.
All mentions of an entity therefore stay consistent, distinct entities stay distinct, and the text
remains realistic for model training.

Only mentions are shuffled to assign surrogates. The texts are shuffled once, to join the results back.
"""

from __future__ import annotations

import hashlib
import hmac
import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    expr,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from dueline.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_texts,
    store,
    store_result,
)
from dueline.llm.entities import (
    GIVEN_NAMES,
    ENTITY_TYPES,
    classify_mention,
    detect_entities,
)
from dueline.operators.relational import union_by_name, aggregate_by
from dueline.session import get_shuffle_partitions

log = logging.getLogger(__name__)

ENTITY_KEY = ["kind", "identity"]

# Spark redacts this setting from its logs because the name contains "secret".
SECRET_KEY_CONF = "spark.dueline.surrogates.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"

# The first matching character class selects the replacement alphabet. Vowels map to vowels to keep words pronounceable.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[аеёиоуыэюяіїє]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզիլկհմնոսվտր",
    r"\p{IsGeorgian}": "აბგდევზილმნორსტუ",
    r"\p{IsHebrew}": "אבגדהוזחטילסערשת",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHan}": "山川田中大小林木本村井石金文明安",
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    ".": "bcdfghjklmnprstvwz",
}
_SIGNIFICANT = r"[\p{L}\p{N}]"
_HEXADECIMAL_KINDS = ("secret", "ipv6", "mac")

_CANDIDATES_PER_PASS = 3
# If an entity is still unassigned after this many passes, its candidates grow by one character per additional pass.
_FORMAT_PRESERVING_PASSES = 3


def get_secret_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_KEY_CONF``, or a public default that lets anyone verify a guessed original value."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates are drawn with a public trial key",
            SECRET_KEY_CONF,
        )
    return key or _INSECURE_DEFAULT_KEY


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace every mention in ``text``, and add or replace ``surrogates``, an array of (``kind``, ``value``) in text order.

    Entity types are defined in :data:`dueline.llm.entities.ENTITY_TYPES`. Given names keep their script and
    gender, surnames their script and gender suffix, email addresses their top-level domain and streets
    their type. Card and account numbers get valid check digits. The full and compressed forms of an
    IPv6 address count as two entities. The result is deterministic for a given key and corpus. The key
    is part of the query plan, so plans and event logs must be kept as private as the key.

    Null texts and texts without mentions are unchanged. Every row is returned with its other
    columns, even if its id is null or duplicated.
    """
    annotated = join_annotations(
        docs,
        store_result(
            docs.sparkSession,
            "surrogates",
            lambda: _collect_document_surrogates(docs, key),
        ),
    )
    segments = zip_with(
        detect_entities(col("text"))["gaps"],
        "surrogates.value",
        lambda gap, value: concat_ws("", gap, value),
    )
    text = when(col("surrogates").isNull(), col("text")).otherwise(
        array_join(segments, "")
    )
    return annotated.withColumns(
        {"text": text, "surrogates": coalesce("surrogates", array())}
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``identity``).

    A surrogate never collides with an identity or another surrogate of the same kind. If a format has
    too few values to allow that, surrogates are lengthened and IP addresses fall back to IPv6.
    """
    entities = store(entities.select(*ENTITY_KEY).distinct(), "entities")
    reserved = entities.selectExpr("kind", "identity AS surrogate")
    pending = entities
    assigned = None
    for pass_index in count():
        first_attempt = pass_index * _CANDIDATES_PER_PASS
        extra_chars = max(pass_index + 1 - _FORMAT_PRESERVING_PASSES, 0)
        attempts = pending.selectExpr(
            "*",
            f"explode(sequence({first_attempt}, {first_attempt + _CANDIDATES_PER_PASS - 1})) AS attempt",
        )
        # These rows are small but expensive to process, so size-based partitioning would put them all in a few tasks.
        attempts = attempts.repartition(
            get_shuffle_partitions(entities.sparkSession), *ENTITY_KEY
        )
        # Materialise the candidates; otherwise their lambdas can break Spark 4.1's constraint inference for the union.
        candidates = store(
            _generate_candidates(attempts, key, extra_chars), "candidates"
        ).filter("surrogate IS NOT NULL")
        # Reserved values have a null attempt, which sorts first, so they take precedence over any colliding candidate.
        combined = union_by_name([candidates, reserved])
        accepted = aggregate_by(
            combined, ["kind", "surrogate"], claim="min(struct(attempt, identity))"
        )
        accepted = accepted.select("kind", "surrogate", "claim.*").filter(
            "attempt IS NOT NULL"
        )
        selected = store(
            aggregate_by(accepted, ENTITY_KEY, surrogate="min_by(surrogate, attempt)"),
            "chosen",
        )
        reserved = union_by_name([reserved, selected.drop("identity")])
        assigned = union_by_name([assigned, selected])
        if assigned.count() == entities.count():
            return assigned
        pending = entities.join(assigned, ENTITY_KEY, "left_anti")


def _collect_document_surrogates(docs: DataFrame, key: str) -> DataFrame:
    detected = select_keyed_texts(docs).select(
        *DOCUMENT_KEY,
        posexplode(detect_entities(col("text"))["mentions"]).alias("place", "mention"),
    )
    mentions = store(_parse_mentions(detected), "mentions")
    surrogates = assign_surrogates(
        mentions.filter("kind != 'given_name' AND identity != ''"), key
    )
    surrogate = coalesce(
        "surrogate",
        try_element_at(_build_given_name_mapping(key), "identity"),
        "identity",
    )
    replacements = mentions.join(surrogates, ENTITY_KEY, "left").withColumn(
        "surrogate", surrogate
    )
    replacements = replacements.withColumn(
        "value", concat("lead", _format_surrogate(), "tail")
    )
    sorted_surrogates = "transform(sort_array(collect_set(struct(place, kind, value))), it -> struct(it.kind, it.value))"
    return aggregate_by(replacements, DOCUMENT_KEY, surrogates=sorted_surrogates)


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each mention into its ``kind``, preserved prefix (``lead``) and suffix (``tail``), ``body`` and ``identity``."""
    kind, body = col("kind"), col("body")

    def extract_affix(patterns: dict[str, str]) -> Column:
        matches = (
            when(kind == name, regexp_extract("mention", pattern, 0))
            for name, pattern in patterns.items()
        )
        return coalesce(*matches, lit(""))

    normalised = when(kind == "secret", body).otherwise(lower(body))
    identity = when(kind == "ip", body).otherwise(
        regexp_replace(normalised, f"[^{_SIGNIFICANT}]", "")
    )
    return (
        mentions.withColumn("kind", classify_mention(col("mention")))
        .withColumn(
            "lead",
            extract_affix(
                {
                    name: f"^{spec.lead}"
                    for name, spec in ENTITY_TYPES.items()
                    if spec.lead
                }
            ),
        )
        .withColumn(
            "tail",
            extract_affix(
                {
                    name: f"{spec.tail}$"
                    for name, spec in ENTITY_TYPES.items()
                    if spec.tail
                }
            ),
        )
        .withColumn(
            "body",
            expr(
                "substr(mention, length(lead) + 1, length(mention) - length(lead) - length(tail))"
            ),
        )
        .withColumn("identity", identity)
        .drop("mention")
    )


def _generate_candidates(attempts: DataFrame, key: str, extra_chars: int) -> DataFrame:
    """Generate a candidate ``surrogate`` per attempt, ``extra_chars`` longer than its identity, or null if invalid."""
    kind = col("kind")
    identity = col("identity")
    generated = col("drawn")
    template_chars = split(
        concat(identity, repeat(right(identity, lit(1)), extra_chars)), ""
    )
    surrogate = (
        when(
            kind == "card",
            _with_luhn_digit(expr("left(identity, 1) || substr(drawn, 3)")),
        )
        .when(
            kind == "iban",
            _with_iban_digits(expr("left(identity, 2)"), expr("substr(drawn, 5)")),
        )
        .when(kind == "ip", _generate_ipv6() if extra_chars else _generate_ipv4())
        .otherwise(generated)
    )
    # A stem that ends in a surname suffix could collide with another stem's full surrogate.
    is_ambiguous = (kind == "surname") & generated.rlike(
        ENTITY_TYPES["surname"].tail + "$"
    )
    is_malformed = (kind == "street") & generated.startswith("0")
    return (
        attempts.withColumn(
            "seed", _hmac(key, concat_ws(" ", "kind", "attempt", "identity"))
        )
        .withColumn(
            "is_hex", kind.isin(*_HEXADECIMAL_KINDS) & identity.rlike(r"^\p{XDigit}+$")
        )
        .withColumn(
            "drawn", array_join(transform(template_chars, _random_char_like), "")
        )
        .select(
            *ENTITY_KEY,
            "attempt",
            when(~is_ambiguous & ~is_malformed, surrogate).alias("surrogate"),
        )
    )


def _random_index(index: Column, n_choices: Column) -> Column:
    return pmod(xxhash64("seed", index), n_choices).cast("int")


def _random_char_like(character: Column, index: Column) -> Column:
    lowercase = lower(character)
    alphabet_cases = (
        when(lowercase.rlike(pattern), alphabet)
        for pattern, alphabet in _ALPHABETS.items()
    )
    alphabet = coalesce(
        when(col("is_hex") & (lowercase >= "a"), "abcdef"), *alphabet_cases
    )
    return _match_case(
        character, substr(alphabet, _random_index(index, length(alphabet)) + 1, lit(1))
    )


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _format_surrogate() -> Column:
    """Apply the separators and letter case of the mention's body to the surrogate."""
    surrogate = col("surrogate")
    original_chars = regexp_extract_all("body", lit(_SIGNIFICANT), 0)
    surrogate_chars = zip_with(original_chars, split(surrogate, ""), _match_case)
    formatted = zip_with(
        split("body", _SIGNIFICANT),
        surrogate_chars,
        lambda sep, char: concat_ws("", sep, char),
    )
    return when(col("kind") == "ip", surrogate).otherwise(array_join(formatted, ""))


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), apply_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4() -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        min_value, n_choices = (
            element_at(lit(by_length), length(original))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_index(index, n_choices)).cast("string")

    return array_join(transform(split("identity", r"\."), generate_octet), ".")


def _generate_ipv6() -> Column:
    return concat(lit("2001:db8"), regexp_replace(left("seed", lit(24)), "....", ":$0"))


def _hmac(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _build_given_name_mapping(key: str) -> Column:
    """Map each given name to the next of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        entries += (f"{cycle[index - 1]}:{name}" for index, name in enumerate(cycle))
    return str_to_map(lit(",".join(entries)))
