"""PII candidate extraction and the regex, gazetteer and context labeling functions that vote on the candidates."""

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date", "address", "name")

FEATURE_COUNT = 1 << 16

YES, NO, ABSTAIN = 1, -1, 0

# Gazetteers: common given names and surnames, street types, and stop words that indicate a false positive.
_PERSON_NAMES = frozenset(
    """ahmed alice ana anna antonio bob carlos carmen claire daniel david elizabeth emma fatima francois hans james
    jane jean jennifer john jose juan julia klaus laura linda luis maria marie mary michael olga patricia paul peter
    pierre priya robert sarah sophie susan thomas wei william
    bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson jones khan kim lee lopez martin
    martinez miller moreau nguyen patel rodriguez schmidt schneider singh smith taylor wang weber williams wilson
    """.split()
)
_STREET_TYPES = frozenset(
    "avenida avenue ave boulevard calle court drive lane place road rue square street way".split()
)
_STOP_WORDS = frozenset(
    """the this that and for with from was are our new north south east west san los las les der die das und
    university company inc corp ltd license public general version chapter street road avenue noreply""".split()
)
# Common email top-level domains and the issuer prefixes of the major card networks.
_EMAIL_TLDS = frozenset("com org net edu gov io de fr es uk".split())
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# Keywords that typically precede each kind of PII, and keywords that precede false positives.
_CONTEXT_KEYWORDS = {
    "email": {"email", "mail", "contact", "write", "reach"},
    "ip": {"ip", "address", "host", "client", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "payment"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "contact"},
    "ssn": {"ssn", "social", "security"},
    "iban": {"iban", "account", "bank", "transfer"},
    "birth_date": {"born", "birth", "birthday", "dob"},
    "address": {"address", "lives", "living", "resides", "ship"},
    "name": {
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "dear",
        "name",
        "signed",
        "regards",
        "herr",
        "frau",
        "contact",
    },
}
_NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "version release build isbn order invoice serial part model published updated".split()
)

_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_PATTERN}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    f"(?<!{_LOCAL_PART_PATTERN}){_EMAIL_PATTERN.pattern}"
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Standard formats by PII kind.
_FORMAT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9].{0,200}[A-Za-z]{2}"),
    "ip": re.compile(
        r"[0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9A-Fa-f]{4}(:[0-9A-Fa-f]{1,4}){7}"
    ),
    "card": re.compile(
        r"[0-9]{15,16}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    ),
    "phone": re.compile(
        r"\+[1-9].{7,22}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"
    ),
    "ssn": re.compile(r"[0-8].*"),
    "iban": re.compile(r".{15,42}"),
}

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[0-9]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3


class Candidate(NamedTuple):
    """A span that may be PII, with its lowercased tokens and surrounding context tokens."""

    kind: str
    start: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


class CandidateFinder(NamedTuple):
    """Finds spans of one kind in texts matching the `gate` prefilter. If `is_base`, valid spans are always reported."""

    kind: str
    gate: str
    matches: Callable[[str], Iterator[re.Match]]
    is_base: bool = False

    def candidates(self, text: str) -> Iterator[Candidate]:
        """Yield the candidate spans in `text` from left to right."""
        for match in self.matches(text):
            start, end = match.span(match.lastindex or 0)
            parts = (
                text[max(start - _CONTEXT_CHARS, 0) : start],
                text[start:end],
                text[end : end + _CONTEXT_CHARS],
            )
            before, words, after = (
                _TOKEN_PATTERN.findall(part.lower()) for part in parts
            )
            yield Candidate(
                self.kind,
                start,
                text[start:end],
                words,
                before[-_CONTEXT_WORDS:],
                after[:1],
            )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the same matches as `_EMAIL_PATTERN.finditer` without retrying at every offset of a long word.

    A match can only start at the beginning of a run of local-part characters or directly after the previous match.
    """
    position = 0
    while match := _EMAIL_PATTERN.match(
        text, position
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield match
        position = match.end()


def _build_finder(
    kind: str, pattern: str, is_base: bool = False, search: str = "{}"
) -> CandidateFinder:
    return CandidateFinder(
        kind, pattern, re.compile(search.format(pattern)).finditer, is_base
    )


FINDERS = (
    CandidateFinder("email", "@", _find_emails, is_base=True),
    _build_finder("ip", r"[0-9]+(?:\.[0-9]+){3}", is_base=True, search="(?<![0-9]){}"),
    _build_finder("card", r"[0-9](?:[ -]?[0-9])+", is_base=True),
    _build_finder("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    CandidateFinder(
        "email",
        _AT,
        re.compile(
            rf"\b[\w.]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"
        ).finditer,
    ),
    _build_finder("ip", r"\b[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}\b"),
    _build_finder(
        "phone", r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
    ),
    _build_finder("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    _build_finder(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    _build_finder(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    _build_finder("address", r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,3}\b"),
    _build_finder("name", r"\b[A-Z][a-z]{1,20} [A-Z][a-z]{1,20}\b", search="(?=({}))"),
)


def is_valid(kind: str, value: str) -> bool | None:
    """Return whether `value` passes the range, length or checksum rules for its kind, or None if there are none."""
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "email":
            return True
        case "ip":
            return ":" in value or all(
                float(octet) <= 255 for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                digits[:3] not in ("000", "666")
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in value[4:] + value[:4]
                        if char != " "
                    )
                )
                % 97
                == 1
            )
    return None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def usual_form(candidate: Candidate) -> int:
    """Vote on whether the value matches the standard format for its kind. Abstain if no format is defined."""
    pattern = _FORMAT_PATTERNS.get(candidate.kind)
    return (
        ABSTAIN
        if pattern is None
        else YES if pattern.fullmatch(candidate.value) else NO
    )


def checksum(candidate: Candidate) -> int:
    """Vote on whether the value passes `is_valid`. Abstain if its kind has no validation rules."""
    return {True: YES, False: NO, None: ABSTAIN}[
        is_valid(candidate.kind, candidate.value)
    ]


def gazetteer(candidate: Candidate) -> int:
    """Vote by looking up known person names, street types, email TLDs and card prefixes."""
    match candidate.kind:
        case "name":
            return (NO, ABSTAIN, YES)[
                sum(word in _PERSON_NAMES for word in candidate.words)
            ]
        case "address":
            return NO if _STREET_TYPES.isdisjoint(candidate.words) else YES
        case "email":
            return YES if _EMAIL_TLDS.intersection(candidate.words[-1:]) else ABSTAIN
        case "card":
            return (
                YES
                if candidate.value.startswith(_CARD_PREFIXES)
                and len(candidate.value) >= 13
                else NO
            )
    return ABSTAIN


def stop_list(candidate: Candidate) -> int:
    """Vote NO if a name or email contains a stop word, such as a function word or a place or organization term."""
    return (
        NO
        if candidate.kind in ("name", "email")
        and _STOP_WORDS.intersection(candidate.words)
        else ABSTAIN
    )


def cue_words(candidate: Candidate) -> int:
    """Vote YES if a context keyword precedes the span. Dates are only PII in context, so they otherwise get NO."""
    if _CONTEXT_KEYWORDS[candidate.kind].intersection(candidate.before):
        return YES
    return NO if candidate.kind == "birth_date" else ABSTAIN


def counter_cues(candidate: Candidate) -> int:
    """Vote NO if a negative context keyword, such as "version" or "order", precedes the span."""
    return NO if _NEGATIVE_CONTEXT_KEYWORDS.intersection(candidate.before) else ABSTAIN


LABELERS = (usual_form, checksum, gazetteer, stop_list, cue_words, counter_cues)


def features(candidate: Candidate, votes: list[int]) -> list[int]:
    """Return hashed indicator features for a candidate's shape, tokens, context and votes."""
    shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", candidate.value[:40]))
    vote_features = [
        f"vote {labeler_id} {vote}" for labeler_id, vote in enumerate(votes) if vote
    ]
    kind_features = [
        f"shape {shape}",
        *(f"word {word}" for word in candidate.words[:6] if word.isalpha()),
        *(f"before {word}" for word in candidate.before),
        *(f"after {word}" for word in candidate.after),
        *vote_features,
    ]
    feature_names = [
        *vote_features,
        *(f"{candidate.kind} {name}" for name in kind_features),
    ]
    return [zlib.crc32(name.encode()) % FEATURE_COUNT for name in feature_names]
