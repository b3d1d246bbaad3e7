"""Column expressions for keyed surrogates that preserve an entity's kind, script, gender and format.

An entity is identified by its kind and canonical form (``canonicalize_mention``), so differently
formatted mentions of a phone number or name resolve to the same entity. ``propose_surrogate``
generates a surrogate in that form, and ``format_surrogate`` applies a mention's punctuation and case.
"""

import hashlib
import hmac
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunwake.llm.columns import let
from sunwake.llm.entities import GivenNames

# Each character is replaced with one from the first alphabet whose pattern it matches.
DIGITS = "0123456789"
ALPHABETS = {
    r"\p{N}": DIGITS,
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "àáäèéêíóöúü",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
HEX_LETTERS = "abcdef"
# Family name suffixes that indicate gender.
GENDERED_ENDINGS = "ov ova ová ev eva ski ska son dóttir ов ова ев ева ин ина ский ская ος ης ας ου".split()
# After this many collisions a format is considered exhausted, and each retry adds another digit.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_NOT_ALNUM = r"[^\p{L}\p{N}]"


def canonicalize_mention(kind: Column, body: Column) -> Column:
    """Lowercase a mention and strip non-alphanumeric characters. IPv4 addresses keep their dots."""
    return F.when(kind == "ipv4", body).otherwise(
        F.regexp_replace(F.lower(body), _NOT_ALNUM, "")
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hash_to_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _substitute_characters(entity: Column, seed: Column, is_hex: Column) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.when(is_hex & F.lit(HEX_LETTERS).contains(character), HEX_LETTERS),
            *(
                F.when(character.rlike(pattern), letters)
                for pattern, letters in ALPHABETS.items()
            ),
        )
        return let(
            alphabet,
            lambda a: F.substring(
                a, _hash_to_index(seed, position, F.length(a)) + 1, 1
            ),
        )

    return F.concat_ws("", F.transform(_split_characters(entity), replace_character))


def _ipv4_surrogate(entity: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address, preserving the number of digits in each octet."""

    def replace_octet(octet: Column, position: Column) -> Column:
        bounds = F.lit([0, 10, 100, 256])
        low = bounds[F.length(octet) - 1]
        high = bounds[F.length(octet)]
        return (low + _hash_to_index(seed, position, high - low)).cast("string")

    return F.concat_ws(".", F.transform(F.split(entity, r"\."), replace_octet))


def _card_surrogate(entity: Column, substituted: Column) -> Column:
    """Build a card number from the original network digit, new digits and a Luhn check digit."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    payload = F.concat(
        F.substring(entity, 1, 1),
        F.substring(substituted, 2, F.length(substituted) - 2),
    )
    values = F.transform(_split_characters(F.reverse(payload)), apply_luhn_weight)
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _iban_surrogate(entity: Column, substituted: Column) -> Column:
    """Build an IBAN from the original country code, ISO 13616 check digits and a new account."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.substring(entity, 1, 2)
    account = F.substr(substituted, F.lit(5))
    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _family_name_surrogate(entity: Column, substituted: Column) -> Column:
    suffix = F.regexp_extract(entity, f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$", 0)
    return F.concat(
        F.left(substituted, F.length(substituted) - F.length(suffix)), suffix
    )


def _derive_subkey(secret_key: str, purpose: str) -> str:
    return hmac.new(secret_key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def given_name_surrogate(
    name: Column, secret_key: str, given_names: GivenNames
) -> Column:
    """Map a given name to another of the same script and gender.

    The mapping is a keyed cyclic permutation, so no two names collide.
    """
    successors = {}
    for names in given_names.values():
        cycle = sorted(
            set(names), key=lambda given_name: _derive_subkey(secret_key, given_name)
        )
        if len(cycle) < 2 or not successors.keys().isdisjoint(cycle):
            raise ValueError(
                "Every list of given names needs two or more that are in no other."
            )
        successors.update(pairwise([*cycle, cycle[0]]))
    return F.map_from_arrays(F.lit(list(successors)), F.lit(list(successors.values())))[
        name
    ]


def propose_surrogate(
    kind: Column, entity: Column, secret_key: str, attempt: int
) -> Column:
    """Generate a deterministic candidate surrogate that cannot be traced back without the key."""
    extra_digits = "0" * max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)

    def generate_from_seed(seed: Column) -> Column:
        def apply_kind_rules(substituted: Column) -> Column:
            return (
                F.when(kind == "ipv4", _ipv4_surrogate(entity, seed))
                .when(kind == "card", _card_surrogate(entity, substituted))
                .when(kind == "iban", _iban_surrogate(entity, substituted))
                .when(
                    kind == "family_name", _family_name_surrogate(entity, substituted)
                )
                .otherwise(substituted)
            )

        is_hex = kind.isin("secret", "ipv6") & entity.rlike("^[0-9a-f]++$")
        candidate = let(
            let(
                is_hex, lambda hex_flag: _substitute_characters(entity, seed, hex_flag)
            ),
            apply_kind_rules,
        )
        if not extra_digits:
            return candidate
        return F.concat(
            candidate,
            _substitute_characters(F.lit(extra_digits), F.reverse(seed), F.lit(False)),
        )

    inner_key, outer_key = (
        F.lit(_derive_subkey(secret_key, f"{layer} {attempt}"))
        for layer in ("inner", "outer")
    )
    digest = F.sha2(
        F.concat(outer_key, F.sha2(F.concat_ws(" ", inner_key, kind, entity), 256)), 256
    )
    return let(digest, generate_from_seed)


def format_surrogate(body: Column, surrogate: Column) -> Column:
    """Apply the original mention's punctuation and letter case to a surrogate."""

    def with_position(character: Column, position: Column) -> Column:
        return F.struct(position.alias("place"), character.alias("character"))

    def fill_slots(slots: Column) -> Column:
        def fill_slot(character: Column, index: Column) -> Column:
            slot = F.get(slots, index)
            cased = F.when(
                slot["character"].rlike(r"\p{Lu}"), F.upper(character)
            ).otherwise(character)
            overflow_position = F.element_at(slots, -1)["place"] + index / (index + 1)
            return with_position(cased, F.coalesce(slot["place"], overflow_position))

        return F.transform(
            _split_characters(F.regexp_replace(surrogate, _NOT_ALNUM, "")), fill_slot
        )

    original_chars = F.transform(
        _split_characters(body),
        lambda char, position: with_position(char, position.cast("double")),
    )
    punctuation = F.filter(
        original_chars, lambda entry: entry["character"].rlike(_NOT_ALNUM)
    )
    surrogate_chars = let(
        F.filter(original_chars, lambda entry: ~entry["character"].rlike(_NOT_ALNUM)),
        fill_slots,
    )
    return F.concat_ws(
        "", F.sort_array(F.concat(punctuation, surrogate_chars))["character"]
    )
