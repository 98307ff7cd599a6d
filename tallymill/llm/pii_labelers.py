"""PII candidate patterns and the labelers that vote on each candidate.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching time
linear and stack depth constant on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.columns import let

CONTEXT_CHARACTERS = 40

# Lowercase gazetteers: common person names, and words that indicate public information.
GIVEN_NAMES = """
    adam ahmed alejandro alice ana andrea andreas andrew anna anne anthony antonio barbara brian
    camille carlos carmen catherine charles chloe christian christine christopher claire claudia
    daniel david diego edward elena elizabeth emily emma eric fatima francisco françois george hans
    helen isabel isabelle ivan jacques james jane javier jean jennifer jessica john jorge jose josé
    joseph juan julia julie jürgen karen kevin klaus laura linda lisa louis lucia luis lukas manuel
    margaret maria marie martin mary maría matthew michael michel miguel mohammed monika nathalie
    nicolas olga oliver olivia pablo patricia paul pedro peter philippe pierre priya richard robert
    sabine sandra sara sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang
""".split()
FAMILY_NAMES = """
    adams ali allen anderson baker bauer becker bernard brown campbell chen clark davis diaz doe
    dubois dupont durand fernandez fernández fischer garcia garcía gomez gonzalez gonzález harris
    hernandez hoffmann ivanov jackson johnson jones khan kim koch kumar laurent lee lefebvre leroy
    lewis li lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel
    perez petit pérez richter robinson rodriguez rodríguez rossi sanchez schmidt schneider schulz
    scott silva singh smith sánchez taylor thompson torres wagner walker wang weber williams wilson
    wright zhang
""".split()
PUBLIC_WORDS = """
    admin airport association bank college company contact corporation foundation hospital hotel inc
    info institute library license museum noreply public sales school support the university
    version webmaster
""".split()

# Placeholder values used in documentation and forms.
PLACEHOLDER_PATTERN = (
    r"^(.)(?:\1|[ .-])++$|xxxx|changeme|your_?(api_?)?(key|token|password)|^[<$%{]"
)
# Context cues that mark the following number or name as non-personal or personal, respectively.
IMPERSONAL_CUE = (
    r"\b(version|build|release|order|invoice|isbn|issn|serial|sku|commit|sha\d*|checksum|hash|"
    r"published|updated)\b(\W+(no|number|id|on|is))?\W*$"
)
PERSONAL_CUE = r"\b(my|his|her|your|me|mein|meine|mon|mi)\b[^.!?\n]{0,25}$"
MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
DIGIT = "[0-9]"
MANY_DIGITS = "[0-9](?:[ -]?[0-9]){14}"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Candidates are the leftmost, non-overlapping matches of ``pattern``, which only runs on texts
    that match the cheaper ``hint`` prefilter. ``check`` validates a candidate's format. ``certain``
    kinds rely on that check alone; others use the classifier. ``cue`` matches lowercased context
    words that precede this kind, and ``listed`` matches lowercased values against a gazetteer.
    An ``ambiguous`` pattern mostly yields false positives, so a missing cue counts against it.
    """

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None
    cue: str | None = None
    listed: str | None = None
    certain: bool = False
    ambiguous: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_in_gazetteer(word: Column, gazetteer: Sequence[str]) -> Column:
    return word.rlike(f"^({'|'.join(gazetteer)})$")


def _is_card_number(value: Column, fewest_digits: int = 16) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        return F.when(
            F.length(digits).between(fewest_digits, 19), passes_luhn
        ).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        check=_make_regex_validator("@"),
        cue="e-?mail|mailto|write|contact|courriel|correo",
        listed=r"@(aol|gmail|gmx|hotmail|icloud|outlook|proton|protonmail|yahoo)\.",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=DIGIT,
        check=_make_regex_validator(r"^(0*+(25[0-5]|2[0-4]\d|1\d\d|\d?\d)?(\.|$)){4}$"),
        cue="ip|address|client|from|host",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=MANY_DIGITS,
        check=_is_card_number,
        cue="card|visa|mastercard|karte|carte|tarjeta",
        listed="^(4|5[1-5]|2[2-7]|35|6[025])",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=DIGIT,
        check=lambda value: F.length(_extract_digits(value)).between(8, 15),
        cue="call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+].)(?:(?<=\()\d{3}\) ?|(?<=\d)\d\d[ .-])\d{3}[ .-]\d{4}\b",
        hint=DIGIT,
        check=_make_regex_validator(r"^(\(\d{3}\)|[2-9]\d\d([.-])\d{3}\2)"),
        cue="call|phone|tel|telephone|mobile|cell|fax|reach",
    ),
    PiiKind(
        # Catches 15-digit cards, and cards where adjacent digits fail the "card" length check.
        "account_number",
        r"\d(?<!\w.)\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})\b",
        hint=MANY_DIGITS,
        check=lambda value: value.rlike("^[2-6]")
        & _is_card_number(value, fewest_digits=15),
        cue="card|amex|account",
    ),
    PiiKind(
        "ssn",
        r"\d(?<!\w.)\d\d[ -]\d\d[ -]\d{4}\b",
        hint=DIGIT,
        check=_make_regex_validator(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        cue="ssn|social security",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=DIGIT,
        check=_is_iban,
        cue="iban|account|konto|compte|cuenta",
    ),
    PiiKind(
        "birth_date",
        rf"\b(?:\d\d?[./]\d\d?[./]\d{{4}}|\d{{4}}-\d\d-\d\d|\d\d? {MONTH} \d{{4}}"
        rf"|{MONTH} \d\d?, \d{{4}})\b",
        hint=r"19\d\d|20\d\d",
        cue="born|birth|birthday|dob|geboren|née?|nacid[oa]",
        ambiguous=True,
    ),
    PiiKind(
        "address",
        r"\d(?<!\w.)\d{0,4} (?:\p{Lu}\p{Ll}++ ){1,3}"
        r"(?:Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Blvd)\b",
        hint=DIGIT,
        check=_make_regex_validator("^[1-9]"),
        cue="address|lives?|living|resides?|ship|deliver",
    ),
    PiiKind(
        "secret",
        r"""(?<=[=:] ?["']?)[\w+/-]{16,}+=*|\b(?:AKIA[A-Z0-9]{16}|gh[pos]_\w{36})\b""",
        hint=DIGIT,
        check=lambda value: F.when(value.rlike("^(AKIA[A-Z0-9]{16}|gh._.{36})$"), True),
        cue=r"\w*(token|secret|password|passwd|key)|bearer",
        listed="^(akia|gh[pos]_|sk[-_]|xox[bp]-)",
        ambiguous=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"[\])]",
        check=_make_regex_validator(r"[A-Za-z]{2}$"),
        cue="e-?mail|write|contact",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Mr|Mrs|Ms|Dr|Dear|Contact))"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,3}+",
        hint="",
        cue=r"(mr|mrs|ms|dr|prof|herr|frau|mme|señor|señora|dear|name|name is|signed)(?=\W+$)",
        listed=rf"(^| )({'|'.join(GIVEN_NAMES)}) ",
        ambiguous=True,
    ),
)


def dispatch_by_kind(
    candidate: Column,
    kinds: Sequence[PiiKind],
    rule: Callable[[PiiKind], Column | None],
) -> Column:
    """Evaluate ``rule`` for the candidate's kind, returning null if the rule returns ``None``."""
    cases = [
        (kind.name, result) for kind in kinds if (result := rule(kind)) is not None
    ]
    initial_case = F.when(F.lit(False), F.lit(None).cast("boolean"))
    return reduce(
        lambda acc, case: acc.when(candidate["kind"] == case[0], case[1]),
        cases,
        initial_case,
    )


def apply_labelers(candidate: Column, kinds: Sequence[PiiKind]) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: true for PII, false for non-PII, null to abstain.

    A candidate has a ``kind``, a ``value``, and the context ``before`` and ``after`` it.
    """
    value = candidate["value"]
    before = F.lower(candidate["before"])
    value_lower = F.lower(value)

    def check_format(kind: PiiKind) -> Column | None:
        return kind.check and kind.check(value)

    def check_gazetteer(kind: PiiKind) -> Column | None:
        return kind.listed and value_lower.rlike(kind.listed)

    def check_cue(kind: PiiKind) -> Column | None:
        if kind.cue is None:
            return None
        has_cue = before.rlike(rf"(?U)\b({kind.cue})\b[^\n]{{0,20}}$")
        return has_cue if kind.ambiguous else F.when(has_cue, True)

    first_word, last_word = (
        F.substring_index(value_lower, " ", side) for side in (1, -1)
    )
    is_part_of_token = before.rlike(r"\d[.-]$|\w$") | candidate["after"].rlike(
        r"^([.-]\d|\w)"
    )
    return {
        "regex_format": dispatch_by_kind(candidate, kinds, check_format),
        "regex_placeholder": F.when(value_lower.rlike(PLACEHOLDER_PATTERN), False),
        "regex_part_of_code": F.when(is_part_of_token, False),
        "gazetteer_listed": F.when(
            dispatch_by_kind(candidate, kinds, check_gazetteer), True
        ),
        "gazetteer_full_name": F.when(
            _is_in_gazetteer(first_word, GIVEN_NAMES)
            & _is_in_gazetteer(last_word, FAMILY_NAMES),
            True,
        ),
        "gazetteer_public": F.when(
            value_lower.rlike(rf"\b({'|'.join(PUBLIC_WORDS)})\b"), False
        ),
        "context_cue": F.when(dispatch_by_kind(candidate, kinds, check_cue), True),
        "context_impersonal": F.when(before.rlike(IMPERSONAL_CUE), False),
    }


def extract_shape_features(candidate: Column) -> dict[str, Column]:
    """Extract candidate features that no labeler votes on, to help the classifier generalise."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    return {
        "starts_sentence": before.rlike(r"(^|[.!?]\s|\n)\z"),
        "is_assigned": before.rlike(r"""[=:]\s?["']?$"""),
        "follows_possessive": before.rlike(PERSONAL_CUE),
        "mixes_letters_and_digits": value.rlike(r"\d\p{L}"),
        "is_long": F.length(value) > 24,
    }
