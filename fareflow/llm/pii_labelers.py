"""Candidate patterns and weak-supervision labelers for each kind of PII.

Patterns are Java regular expressions. They use lookbehind and possessive quantifiers where the
naive form would take quadratic time, or overflow the stack, on a very long word or number.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from fareflow.llm.expressions import let

Test = Callable[[Column], Column]

# Small gazetteers of common names, email domains, dialling codes and street types.
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david
    elizabeth emma fatima francisco hans isabel james jane jean jennifer john jose joseph juan
    julia karen klaus laura linda luis manuel maria marie mark mary michael michel mohammed monika
    nathalie olivia patricia paul peter pierre priya richard robert sabine sarah sophie stefan
    susan thomas wei william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown chen davis dubois durand fernandez fischer garcia gomez gonzalez
    hernandez hoffmann jackson johnson jones khan kim kumar laurent lee lefebvre lopez martin
    martinez meyer miller moore moreau müller nguyen patel perez petit rodriguez sanchez schmidt
    schneider singh smith taylor thompson wagner wang weber williams wilson zhang
"""
TOP_LEVEL_DOMAINS = (
    "at au br ca ch cn com de edu es eu fr gov id in info io it jp net nl org uk us"
)
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp"
DIALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 62 81 82 86 91"
CARD_PREFIXES = "34 35 37 40 41 42 43 44 45 46 47 48 49 51 52 53 54 55 60 62 65"
STREET_TYPES = "avenue boulevard drive lane road street"


@dataclass(frozen=True)
class Labeler:
    """Labeling function: votes for or against a candidate if ``fires`` is true, else abstains."""

    name: str
    fires: Test
    in_favour: bool = True


def regex_labeler(name: str, pattern: str, *, in_favour: bool = True) -> Labeler:
    """Create a labeler that fires when ``pattern`` matches within the candidate."""
    return Labeler(name, lambda match: match["value"].rlike(pattern), in_favour)


def gazetteer_labeler(
    name: str, pattern: str, entries: str, *, in_favour: bool = True
) -> Labeler:
    """Create a labeler that fires when the candidate's first ``pattern`` match is in ``entries``.

    The match is lowercased before the lookup.
    """

    def is_in_gazetteer(match: Column) -> Column:
        return lower(regexp_extract(match["value"], pattern, 0)).isin(entries.split())

    return Labeler(name, is_in_gazetteer, in_favour)


def context_labeler(name: str, keywords: str, *, in_favour: bool = True) -> Labeler:
    """Create a labeler that fires when a keyword is among the three words before the candidate."""
    pattern = rf"(?iU)\b(?:{'|'.join(keywords.split())})\b(?:\W+\w+){{0,2}}\W*$"
    return Labeler(name, lambda match: match["before"].rlike(pattern), in_favour)


@dataclass(frozen=True)
class PiiKind:
    """A PII category whose candidates are the ``pattern`` matches that satisfy ``plausible``.

    Candidates that satisfy ``valid`` count as PII regardless of labeler votes. ``needs`` is a
    substring prefilter: texts without it cannot match and are skipped.
    """

    name: str
    pattern: str
    labelers: tuple[Labeler, ...]
    valid: Test = lambda match: lit(False)
    plausible: Test = lambda match: lit(True)
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]", "")


def _digit_count_between(min_digits: int, max_digits: int) -> Test:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def has_valid_checksum(digits: Column) -> Column:
        return (
            aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x)
            % 10
            == 0
        )

    return let(split(reverse(_extract_digits(match)), ""), has_valid_checksum)


def _is_part_of_longer_token(match: Column) -> Column:
    return match["before"].rlike(r"[\p{L}\p{N}_]\z") | match["after"].rlike(
        r"^(?:\w|[.,]\d)"
    )


_PART_OF_LONGER_TOKEN = Labeler(
    "part_of_longer_token", _is_part_of_longer_token, in_favour=False
)
_OTHER_NUMBER_CUE = context_labeler(
    "other_number_cue",
    "build invoice isbn order release section serial version",
    in_favour=False,
)
_PHONE_CUE = context_labeler(
    "phone_cue", "call fax mobile phone tel telefon telephone teléfono"
)
_MAIL_CUE = context_labeler(
    "mail_cue", "contact correo courriel email mail mailto write"
)
_MAIL_DOMAIN = gazetteer_labeler("known_domain", r"(?<!\w)\w++$", TOP_LEVEL_DOMAINS)
_OCTETS = regex_labeler(
    "octets", r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
)

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            _MAIL_DOMAIN,
            gazetteer_labeler(
                "file_ending", r"(?<!\w)\w++$", FILE_EXTENSIONS, in_favour=False
            ),
            _MAIL_CUE,
        ),
        valid=lambda match: lit(True),
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        (
            _OCTETS,
            context_labeler("host_cue", "address client host ip server"),
            _OTHER_NUMBER_CUE,
            _PART_OF_LONGER_TOKEN,
        ),
        valid=_OCTETS.fires,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        (
            Labeler("checksum", _passes_luhn),
            regex_labeler("groups_of_four", r"^\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}$"),
            gazetteer_labeler("issuer", r"^\d\d", CARD_PREFIXES),
            context_labeler(
                "card_cue", "amex card carte karte mastercard tarjeta visa"
            ),
            _OTHER_NUMBER_CUE,
            _PART_OF_LONGER_TOKEN,
        ),
        valid=lambda match: _digit_count_between(14, 19)(match) & _passes_luhn(match),
        plausible=_digit_count_between(13, 19),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        (
            regex_labeler("grouped_digits", r"^\+\d{1,3}(?:[ .-]\(?\d{1,4}\)?){2,5}$"),
            gazetteer_labeler("dialling_code", r"\d+", DIALLING_CODES),
            _PHONE_CUE,
            _PART_OF_LONGER_TOKEN,
        ),
        valid=_digit_count_between(10, 15),
        plausible=_digit_count_between(7, 15),
        needs="+",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)\d{1,4}\)?[ ./-]\d{3,4}[ .-]?\d{3,4}(?![ .-]?\d)",
        (
            regex_labeler("area_code", r"^\(\d{3}\)|^0\d{2,4}[ /]"),
            regex_labeler("three_three_four", r"^\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}$"),
            _PHONE_CUE,
            _OTHER_NUMBER_CUE,
            _PART_OF_LONGER_TOKEN,
        ),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++",
        (_MAIL_DOMAIN, regex_labeler("spelled_dot", r"\[dot\]"), _MAIL_CUE),
        needs="[at]",
    ),
    PiiKind(
        "address",
        r"\d(?<![\w.].)\d{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        (
            gazetteer_labeler("street_type", r"(?<= )\p{L}++$", STREET_TYPES),
            regex_labeler("short_street_type", r" (?:Ave|Blvd|Dr|Ln|Rd|St)$"),
            context_labeler("address_cue", "address deliver live lives resides ship"),
            Labeler(
                "town_follows", lambda match: match["after"].rlike(r"^\.?, \p{Lu}")
            ),
            _OTHER_NUMBER_CUE,
        ),
    ),
    PiiKind(
        "person",
        r"(\p{Lu}(?<!\p{L}.)\p{Ll}++)(?<!\b(?:Dear|Dr|Frau|Herr|Mr|Mrs|Ms))"
        r"(?: (?!\1\b)\p{Lu}\p{Ll}++){1,2}",
        (
            gazetteer_labeler(
                "given_name", r"(?<!\p{L})\p{L}++(?= \p{L}++$)", GIVEN_NAMES
            ),
            gazetteer_labeler("surname", r"(?<= )\p{L}++$", SURNAMES),
            context_labeler(
                "name_cue", "dear dr frau herr madame mr mrs ms name señor señora"
            ),
            regex_labeler(
                "institution",
                r"\b(?:Avenue|Bank|Company|Inc|Institute|Ltd|Road|Street|University)\b",
                in_favour=False,
            ),
        ),
    ),
)
