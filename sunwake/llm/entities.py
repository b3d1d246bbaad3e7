"""Regex-based detection of personally identifiable information (PII) and secrets in text."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names by script and gender. Lists must be disjoint and contain at least two names each.
GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names.
GIVEN_NAMES: GivenNames = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier "
        "John José Juan Klaus Louis Michael Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

# Only digits and cased letters are word characters, so entities also match in unspaced scripts.
_ALNUM = r"\p{LC}\d"
_START = f"(?<![{_ALNUM}])"
_END = f"(?![{_ALNUM}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_COUNTRY_CODE = r"\+\d{1,3}[ .-]?"
_CAPITALISED = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "


class EntityFormat(NamedTuple):
    """Regex fragments for one format of an entity type. Only the ``body`` is sensitive."""

    kind: str
    body: str
    lead: str = ""
    tail: str = ""


# If several formats match, the first takes precedence.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,255}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}",
        tail=r"\p{LC}{2,24}",
    ),
    EntityFormat(
        "secret",
        rf"""(?=[^\s"']{{0,8}}[{_ALNUM}])[^\s"']{{6,}}+""",
        lead=r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"
        r"""["']? ?(?:[=:] ?["']|= ?|: ?(?=[^\s"']{0,64}\d))""",
    ),
    EntityFormat("secret", "[0-9A-Z]{16}", lead="A[KS]IA"),
    EntityFormat(
        "secret", r"[\w-]{16,}+", lead="(?i:gh[opsu]_|sk-|sk_live_|xox[abp]-)"
    ),
    EntityFormat("iban", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    EntityFormat("card", r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"),
    EntityFormat("social_security", r"\d{3}-\d\d-\d{4}"),
    EntityFormat("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        f"{_HEX}:(?:(?:{_HEX}:){{6}}{_HEX}|(?:{_HEX}:){{1,5}}(?::{_HEX}){{1,5}})",
    ),
    EntityFormat(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        lead=f"(?:{_COUNTRY_CODE})?",
    ),
    EntityFormat(
        "phone", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}", lead=_COUNTRY_CODE
    ),
)
_ANY_FORMAT_PATTERN = "|".join(
    f"{fmt.lead}(?:{fmt.body}){fmt.tail}" for fmt in ENTITY_FORMATS
)


def _given_name_pattern(given_names: GivenNames) -> str:
    return f"(?:{'|'.join(re.escape(name) for names in given_names.values() for name in names)})"


def entity_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a per-row regex that matches every entity mention in ``text``.

    A person's name is detected only if it follows a title, or is a known given name followed by a
    capitalised word. Each part of the name then matches anywhere in the text, even on its own.
    """
    known_name = (
        rf"(?={_CAPITALISED} {_CAPITALISED})(?={_given_name_pattern(given_names)} )"
    )
    name_start = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}|{known_name})"
    full_name_pattern = rf"{name_start}({_CAPITALISED}(?: {_CAPITALISED}){{0,2}}){_END}"
    full_names = F.regexp_extract_all(text, F.lit(full_name_pattern), 1)
    parts = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
    )
    alternatives = F.concat_ws(
        "|", F.lit(_ANY_FORMAT_PATTERN), F.sort_array(parts, asc=False)
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def parse_mention(mention: Column, given_names: GivenNames) -> Column:
    """Parse an ``entity_pattern`` match into ``kind``, ``lead``, ``body`` and ``tail`` fields."""

    def to_struct(kind: Column, lead: Column, body: Column, tail: Column) -> Column:
        parts = lead.alias("lead"), body.alias("body"), tail.alias("tail")
        return F.struct(kind.alias("kind"), *parts)

    def try_parse(fmt: EntityFormat) -> Column:
        pattern = rf"\A({fmt.lead})({fmt.body})({fmt.tail})\z"
        parts = (F.regexp_extract(mention, pattern, group) for group in (1, 2, 3))
        return F.when(mention.rlike(pattern), to_struct(F.lit(fmt.kind), *parts))

    is_given_name = mention.rlike(f"^{_given_name_pattern(given_names)}$")
    name_kind = F.when(is_given_name, "given_name").otherwise("family_name")
    return F.coalesce(
        *map(try_parse, ENTITY_FORMATS),
        to_struct(name_kind, F.lit(""), mention, F.lit("")),
    )
