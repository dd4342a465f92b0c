"""PII candidate patterns and the weak labelers that vote on each match.

Each PII kind has a high-recall regex that generates candidates. Five labelers then vote 1 (PII),
-1 (not PII) or 0 (abstain): two use the value's format and validity, one uses gazetteers and two
use the context. No labeler needs to be highly accurate, as their reliabilities are learned.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from cargolink.llm.expressions import bind, total

LABELERS = ("format", "validity", "gazetteer", "left_context", "right_context")
CONTEXT_LENGTH = 32

# Gazetteers: common given names, words that indicate a non-person entity, words that precede a
# name, role-based mailboxes, street suffixes, and IBAN country codes.
GIVEN_NAMES = """Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel
    Maria María Marie Mark Martin Mary Michael Michel Mohammed Monika Nicolas Olga Patricia Paul
    Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William"""
NON_PERSON_WORDS = """Bank City Commons Company Corporation County Foundation General Group Inc
    Institute Kingdom Licence License Ltd National Public Reserved School States Street
    University"""
NAME_PREFIXES = "Ask By Call Contact Dear Dr Email Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof"
ROLE_MAILBOXES = (
    "abuse admin contact help info noreply no-reply postmaster sales support webmaster"
)
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way"
)
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE"

# Context words before and after a number that indicate it is not PII.
NON_PII_CUES = (
    "build invoice isbn order ref release section serial sku tracking ver version"
)
UNITS = "bytes eur kg km mb ms usd"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        return when(index % 2 == 1, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    return bind(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19)
        & (total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0),
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


class PiiKind(NamedTuple):
    """A PII kind and its labeling rules. All string fields except ``name`` are regexes.

    Attributes:
        pattern: Matches candidate spans.
        certain: Whether a valid candidate counts as PII regardless of the votes.
        numeric: Whether every candidate contains a digit, so texts without digits can be skipped.
        usual: The typical format of the value.
        valid: A range or checksum validator.
        listed, excluded: Gazetteer patterns that produce positive and negative votes, respectively.
        cues, sequels: Left and right context words that produce a positive vote.
    """

    name: str
    pattern: str
    certain: bool = False
    numeric: bool = True
    usual: str | None = None
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None
    sequels: str | None = None

    def votes(self, match: Column) -> Column:
        """Return the votes for a match and its context, in ``LABELERS`` order."""
        value = match["value"]
        before = match["before"]
        after = match["after"]
        left_positive = (
            self.cues and rf"(?iu)\b(?:{self.cues})\b\W*+(?:\w{{1,6}}\W++){{0,2}}$"
        )
        left_negative = (
            rf"(?i)\b{_any_of(NON_PII_CUES)}\W*+(?:(?:no|number|id)\W*+)?$|[\p{{L}}_]\z"
        )
        right_positive = self.sequels and rf"^,? (?:{self.sequels})\b"
        right_negative = rf"(?i)^(?:[\p{{L}}_]|[./-][0-9]| ?{_any_of(UNITS)}\b)"
        format_vote = (
            _condition_vote(value.rlike(f"^(?:{self.usual})$"))
            if self.usual
            else lit(0)
        )
        validity_vote = _condition_vote(self.valid(value)) if self.valid else lit(0)
        return array(
            # Suppress a positive format vote when the value fails validation.
            least(format_vote, validity_vote + 1),
            validity_vote,
            _pattern_vote(value, self.listed, self.excluded),
            _pattern_vote(before, left_positive, left_negative),
            _pattern_vote(after, right_positive, right_negative),
        )


def _condition_vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(-1)


def _pattern_vote(text: Column, positive: str | None, negative: str | None) -> Column:
    rules = ((negative, -1), (positive, 1))
    votes = [when(text.rlike(pattern), vote) for pattern, vote in rules if pattern]
    return coalesce(*votes, lit(0))


_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
        numeric=False,
        usual=r"[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}",
        listed=r"(?i)\.(?:com|de|edu|es|fr|net|org|uk)$",
        excluded=rf"(?i)^{_any_of(ROLE_MAILBOXES)}@",
        cues="contact|correo|courriel|e-?mail|mailto|write",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain=True,
        usual=r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        valid=_is_ip_address,
        excluded=r"^(?:0|127|255)\.|\b[3-9][0-9]{2}",
        cues="address|client|host|ip",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=True,
        usual=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{5}",
        valid=_passes_luhn,
        listed=r"^(?:3[47]|4|5[1-5]|6011|65)(?:[ -]?[0-9]){12,15}$",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=True,
        usual=r"\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{2,4}\)?){3,5}",
        valid=lambda value: length(_extract_digits(value)).between(10, 15),
        excluded=r"^\+1\W*8(?:00|88)|^.{0,10}$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        usual=r"\(?[2-9].*",
        excluded=r"^\(?8(?:00|88)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="social security|ssn",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        valid=_passes_mod_97,
        listed=f"^{_any_of(IBAN_COUNTRIES)}",
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="birth|birthday|born|dob|geboren",
    ),
    PiiKind(
        "street_address",
        rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        listed=f" {_any_of(STREET_WORDS)}$",
        cues="address|lives|resides",
        sequels="Apt|Flat|Suite",
    ),
    PiiKind(
        "name",
        rf"{_CAPITALISED}(?<!\b{_any_of(NAME_PREFIXES)})(?: {_CAPITALISED}){{1,2}}",
        numeric=False,
        listed=f"^{_any_of(GIVEN_NAMES)} ",
        excluded=rf"\b{_any_of(NON_PERSON_WORDS)}\b|^(\S+) \1\b",
        cues="dear|dr|frau|herr|madame|monsieur|mrs?|ms|name|prof|señora?|signed",
        sequels="aged|said|says|was born|wrote",
    ),
)
