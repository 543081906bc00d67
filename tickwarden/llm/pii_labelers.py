"""PII detection rules: trusted patterns, high-recall candidate patterns, and labeling functions for the candidates.

Quantifiers are possessive or bounded, and a match can't start inside a run that was already tried. This prevents
quadratic backtracking and stack overflows on any input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"

# Gazetteers: common given names, street types, and words in the names of public organizations, places and works.
GIVEN_NAMES = """Ahmed Alice Ana Andrew Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Lisa Luis Lukas Maria María Marie Mark Mary Michael Mohammed Olga Olivia Paul Peter Petra Pierre
    Priya Richard Robert Sarah Sophie Stefan Susan Thomas Wei William Yuki""".split()
STREET_WORDS = "Avenida Avenue Boulevard Calle Court Drive Lane Place Road Rue Square Straße Street Way".split()
PUBLIC_WORDS = """Apache Bank City Commons Company Copyright Corporation Foundation General Inc Institute Kingdom
    License Licensed Ltd National New Policy Public Reserved Software States Terms United University""".split()
# Context cues: titles and salutations, keywords that precede PII, and keywords that precede non-PII identifiers.
TITLES = (
    "Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora".split()
)
PERSONAL_CUES = """account address bearer born call card contact email fax iban ip key mail mobile name passport passwd
    password phone secret ssn tel token""".split()
TECHNICAL_CUES = "build checksum commit doi hash invoice isbn md5 order page release sha sha1 sha256 version".split()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Maps each kind to (substring that every match contains, regex, match validator).
TRUSTED_PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    "ip": (".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# High-recall patterns for potential PII. If several match at the same position, the first determines the kind.
CANDIDATE_PATTERNS = {
    "email": rf"{_EMAIL_LOCAL_CHAR}{{1,64}}+(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "ip": r"\d{1,3}+(?:\.\d{1,3}+){3}|\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,7}+",
    "card": r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?|\(\d{1,4}\) ?)\d{1,12}(?:(?:-\d{2,4}){1,4}|(?:[ .]\d{2,8}){0,4})",
    "number": r"\d{2,4}+(?:[./-]\d{2,4}+){2,3}+|\d{7,12}+",
    "address": rf"\d{{1,5}}+(?: {_CAPITALIZED_WORD}){{2,4}}+",
    "secret": r"(?=[A-Za-z_]{1,40}+\d|\d{1,40}+[A-Za-z]|AKIA)\w{12,}+",
    "name": rf"(?=\p{{Lu}})(?!(?:{'|'.join(TITLES)}) ){_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}}+",
}
ANY_CANDIDATE_PATTERN = (
    rf"(?<![\w\p{{L}}])(?:{'|'.join(CANDIDATE_PATTERNS.values())})(?![\w\p{{L}}])"
)

# Social security numbers, North American phone numbers, IBANs, and the prefixes of common access keys.
_KNOWN_FORMATS_PATTERN = r"^(?:\d{3}-\d\d-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|[A-Z]{2}\d\d[A-Z\d]{11,30}|(?:AKIA|ghp_|sk_)\w+)$"
_DATE_PATTERN = (
    r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)?\d\d)$"
)


def infer_pii_kind(value: Column) -> Column:
    """Return the PII kind of a value matched by `ANY_CANDIDATE_PATTERN`."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in CANDIDATE_PATTERNS.items()
        )
    )


def apply_labeling_functions(
    kind: Column, value: Column, left_context: Column
) -> dict[str, Column]:
    """Return each labeling function's vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""
    well_formed = (
        F.when(kind == "email", True)
        .when(kind == "ip", value.contains(":") | _is_ip(value))
        .when(kind == "card", _is_card(value))
        .when(kind == "phone", _is_phone(value))
    )
    alnum_transitions = F.regexp_count(value, F.lit(r"\d[A-Za-z]|[A-Za-z]\d"))
    pii_cues = [*PERSONAL_CUES, *TITLES]
    return {
        "regex_well_formed": _vote(well_formed, ~well_formed),
        "regex_known_format": _vote(
            value.rlike(_KNOWN_FORMATS_PATTERN), value.rlike(_DATE_PATTERN)
        ),
        "regex_random_token": _vote(
            (kind == "secret") & (alnum_transitions >= 3),
            (kind == "secret") & value.rlike("[a-z]{7}"),
        ),
        "gazetteer_given_name": _vote(
            F.substring_index(value, " ", 1).isin(GIVEN_NAMES), kind == "name"
        ),
        "gazetteer_street": _vote(
            (kind == "address") & _contains_any_word(value, STREET_WORDS),
            kind == "address",
        ),
        "gazetteer_card_issuer": _vote(
            (kind == "card") & value.rlike("^(?:4|5[1-5]|3[47]|6011)"), kind == "card"
        ),
        "gazetteer_public_name": _vote(
            F.lit(False), _contains_any_word(value, PUBLIC_WORDS)
        ),
        "context_cue": _vote(
            _follows_cue(left_context, pii_cues),
            _follows_cue(left_context, TECHNICAL_CUES),
        ),
        "context_field": _vote(
            left_context.rlike(r"""[=:] ?["']?$"""),
            left_context.rlike(r"(?i)(?:\bthe |[#/$€£])$"),
        ),
    }


def extract_features(kind: Column, value: Column, left_context: Column) -> list[Column]:
    """Return features that supplement the votes, so a candidate can be classified even if every labeling function abstains."""
    shape_features = [
        F.length(value) >= 16,
        F.length(value) >= 32,
        value.contains(" "),
        left_context.rlike(r"(?:^|[.!?]\s|\n)$"),
    ]
    return [
        feature.cast("int")
        for feature in (*(kind == name for name in CANDIDATE_PATTERNS), *shape_features)
    ]


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)


def _contains_any_word(value: Column, words: list[str]) -> Column:
    return value.rlike(f"(?:^| )(?:{'|'.join(words)})(?: |$)")


def _follows_cue(left_context: Column, cues: list[str]) -> Column:
    filler = r"(?: (?:number|no|is|at|me|on)){0,2}[^\p{L}\d]{1,5}"
    return left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)}){filler}$")
