"""Generate a unique surrogate for each PII entity from a secret key, preserving its type and format.

A candidate depends only on the key, the entity and the attempt number. If it collides with an original value or another
entity's surrogate, it is rejected and the entity is retried. After several attempts the candidates get longer, so
assignment converges in a few rounds even if a format has few unused values or there are more people than listed names.
"""

import hashlib
from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.pii_mentions import NAME
from visitloom.llm.pii_patterns import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    GROUPED_KINDS,
    LETTER_RANGES,
)
from visitloom.plans.lineage import Stage

_MAX_SAME_LENGTH_ATTEMPTS = 6


def assign_surrogates(entities: DataFrame, secret_key: str, stage: Stage) -> DataFrame:
    """Assign a surrogate to each entity, returning `scope`, `kind`, `value` and `surrogate` columns.

    Within a scope and kind, surrogates are unique and never equal an original value. `entities` must be deduplicated
    and materialized. It also needs `role` and `gender` columns, which are used only for names.
    """
    join_keys = ["scope", "kind", "surrogate"]
    originals = entities.selectExpr("scope", "kind", "value AS surrogate")
    pending = entities
    assigned = None
    for attempt in count():
        seed = _hmac(secret_key, F.concat_ws("\n", "kind", "value", F.lit(attempt)))
        extra_len = max(0, attempt + 1 - _MAX_SAME_LENGTH_ATTEMPTS)
        candidates = stage(
            pending.withColumn("seed", seed)
            .withColumn("surrogate", _generate_candidate(extra_len))
            .drop("seed")
        )
        used = (
            originals
            if assigned is None
            else originals.union(assigned.select(*join_keys))
        )
        accepted = stage(
            candidates.join(used, join_keys, "left_anti")
            .groupBy(*join_keys)
            .agg(F.min("value").alias("value"))
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        if accepted.count() == candidates.count():
            return assigned
        pending = candidates.join(accepted, ["scope", "kind", "value"], "left_anti")


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the spacing, punctuation and case of the original mention."""

    def substitute_char(char: Column, index: Column) -> Column:
        position = F.regexp_count(F.substring(mention, 1, index + 1), F.lit("[0-9A-Z]"))
        return F.when(
            char.rlike("[0-9A-Z]"), F.substring(surrogate, position, 1)
        ).otherwise(char)

    def match_case(char: Column, original_char: Column) -> Column:
        return F.when(original_char.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    suffix = F.substr(surrogate, F.regexp_count(mention, F.lit("[0-9A-Z]")) + 1)
    return (
        F.when(
            kind.isin(*GROUPED_KINDS),
            F.concat(
                F.array_join(F.transform(F.split(mention, ""), substitute_char), ""),
                suffix,
            ),
        )
        .when(kind == NAME, surrogate)
        .otherwise(
            F.array_join(
                F.zip_with(F.split(surrogate, ""), F.split(mention, ""), match_case), ""
            )
        )
    )


def _hmac(secret_key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`, keyed with the SHA-256 digest of `secret_key`."""
    padded_key = hashlib.sha256(secret_key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _random_int(index: Column | int, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, upper_bound), determined by the entity's `seed` column and `index`."""
    return F.pmod(F.xxhash64("seed", F.lit(index)), upper_bound).cast("int")


def _generate_candidate(extra_len: int) -> Column:
    kind, value = F.col("kind"), F.col("value")

    def with_check_digits(randomized: Column) -> Column:
        card = _append_luhn_check_digit(
            F.concat(F.substring(value, 1, 1), F.substr(randomized, F.lit(3)))
        )
        iban = _build_iban(F.substring(value, 1, 2), F.substr(randomized, F.lit(5)))
        return (
            F.when(kind == "card", card)
            .when(kind == "iban", iban)
            .otherwise(randomized)
        )

    padded = F.concat(value, F.repeat(F.substring(value, -1, 1), extra_len))
    return (
        F.when(kind == NAME, _generate_name(extra_len))
        .when(kind == "ipv4", _generate_ipv4_address(extra_len))
        .otherwise(_let(_randomize_chars(padded), with_check_digits))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _randomize_chars(value: Column) -> Column:
    """Replace digits with random digits, and letters with random letters of the same script and case. Hex stays hex."""

    def replace_char(char: Column, index: Column, latin: Column) -> Column:
        alphabet = F.when(char.rlike(r"\p{N}"), "0123456789").when(
            char.rlike("[A-Za-z]"), latin
        )
        for script, (first, last) in LETTER_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            alphabet = alphabet.when(char.rlike(rf"\p{{Is{script}}}"), letters)
        alphabet = alphabet.when(char.rlike(r"\p{L}"), latin).otherwise(char)
        sampled = _let(
            alphabet,
            lambda choices: F.substring(
                choices, 1 + _random_int(index, F.length(choices)), 1
            ),
        )
        return _let(
            sampled,
            lambda new_char: F.when(char.rlike(r"\p{Lu}"), F.upper(new_char)).otherwise(
                new_char
            ),
        )

    letters = F.when(value.rlike(r"^[\p{XDigit}:]+$"), "abcdef").otherwise(
        "abcdefghijklmnopqrstuvwxyz"
    )
    chars = _let(
        letters,
        lambda latin: F.transform(
            F.split(value, ""), lambda char, i: replace_char(char, i, latin)
        ),
    )
    return F.array_join(chars, "")


def _append_luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return (
            acc * F.when(char > "9", 100).otherwise(10)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4_address(extra_len: int) -> Column:
    """Generate an IPv4 address that preserves each octet's digit count, or any address if `extra_len` is nonzero."""

    def generate_octet(original: Column, index: Column) -> Column:
        if extra_len:
            return _random_int(index, 256)
        low, num_values = (
            F.element_at(F.lit(values), F.length(original))
            for values in ([1, 10, 100], [9, 90, 124])
        )
        return low + _random_int(index, num_values)

    return F.array_join(
        F.transform(F.split("value", r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_name(extra_len: int) -> Column:
    """Sample a name with the same script, role and gender, appending `extra_len` more to form a compound name."""
    script = F.lit("Latin")
    for script_name in FAMILY_NAMES:
        script = F.when(
            F.col("value").rlike(rf"^\p{{Is{script_name}}}"), script_name
        ).otherwise(script)
    pools = F.create_map(*map(F.lit, chain.from_iterable(_build_name_pools().items())))

    def sample_names(role: Column, indices: range) -> Column:
        pool = F.split(pools[F.concat_ws(" ", script, role, "gender")], " ")
        return _let(
            pool,
            lambda names: F.array(
                *(F.get(names, _random_int(i, F.size(names))) for i in indices)
            ),
        )

    full_name = F.concat(
        sample_names(F.lit("family"), range(-1, 0)),
        sample_names(F.lit("given"), range(extra_len + 1)),
    )
    partial_name = sample_names(F.col("role"), range(extra_len + 1))
    return F.when(F.col("role") == "full", F.array_join(full_name, "")).otherwise(
        F.array_join(partial_name, "-")
    )


def _build_name_pools() -> dict[str, str]:
    pools = {}
    for script, family_names in FAMILY_NAMES.items():
        all_given_names = (
            f"{GIVEN_NAMES[script, 'female']} {GIVEN_NAMES[script, 'male']}"
        )
        for gender, form_index in (("female", -1), ("male", 0), ("unknown", 0)):
            pools[f"{script} given {gender}"] = GIVEN_NAMES.get(
                (script, gender), all_given_names
            )
            pools[f"{script} family {gender}"] = " ".join(
                name.split("/")[form_index] for name in family_names.split()
            )
    return pools
