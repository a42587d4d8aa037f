"""Generate candidate PII spans and extract their features for a classifier.

Everything is a column expression over a single text. Patterns are possessive or bounded, so long
runs of digits or letters match in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.llm.frames import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "fax",
        "telefon",
        "tél",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "ref",
    "tracking",
    "total",
    "part",
)
UNITS = ("eur", "usd", "kg", "km", "bytes", "people", "items")

_CONTEXT_CHARS = 32
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) |\.)"
_OBFUSCATED_HOST = rf"[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+){{1,4}}+"


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string. It is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.when(
        F.length(digits).between(12, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates for one PII kind.

    It only runs on texts that match the cheaper prefilter `needs`. A generator with a `rule` is a
    base rule: matches that pass it count as PII regardless of the model, and the rest are dropped.
    """

    kind: str
    needs: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Unicode e-mail addresses, and addresses obfuscated to hide them from crawlers.
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)++",
    ),
    CandidateGenerator(
        "email",
        _AT + _OBFUSCATED_HOST,
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_OBFUSCATED_HOST}",
    ),
    # IPv6 addresses, and defanged IPv4 addresses with bracketed dots.
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w.])\d{1,3}+(?:(?:\.|\[\.\])\d{1,3}+){3}(?!\w)"
    ),
    # Card and phone formats, which match even when other numbers follow them.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\w)(?:\d{13,19}+|\d{4}([ ./-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![\w+./-])(?<!\d )[+(]?\d[\d ()./-]{5,18}\d(?![./-]?\w)"
    ),
)


def _generate_candidates(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return one generator's candidates, deriving offsets from the lengths of matches and gaps."""

    def locate_matches(bound_segments: Column) -> Column:
        matches = bound_segments["values"]
        gaps = bound_segments["gaps"]

        def build_candidate(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(PII_KINDS.index(generator.kind)).alias("kind"),
                F.lit(generator.rule is not None).alias("base"),
                F.lit(generator_index).alias("generator"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda acc, x: acc + x), build_candidate
        )

    segments = F.struct(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
        F.split(text, generator.pattern).alias("gaps"),
    )
    spans = let(segments, locate_matches)
    return (
        F.filter(spans, lambda span: generator.rule(span["value"]))
        if generator.rule
        else spans
    )


def candidates(text: Column) -> Column:
    """Return candidates from all generators. Offsets are zero-based code points; ends are exclusive."""
    spans_by_prefilter: dict[str, list[Column]] = {}
    for i, generator in enumerate(CANDIDATE_GENERATORS):
        spans_by_prefilter.setdefault(generator.needs, []).append(
            _generate_candidates(text, i, generator)
        )
    return F.concat(
        *(
            F.when(text.rlike(prefilter), F.concat(*span_arrays)).otherwise(F.array())
            for prefilter, span_arrays in spans_by_prefilter.items()
        )
    )


def _preceded_by_keyword(left_context: Column, keywords: tuple[str, ...]) -> Column:
    return left_context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b[^\d\n]{{0,16}}\z")


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    left_context = candidate["before"]
    digits = extract_digits(value)
    separators = (" ", r"\.", "-", "/", ":", r"[\[({]")
    format_features = [
        candidate["generator"],
        F.length(value),
        F.length(digits),
        F.ascii(digits),
        F.ascii(value),
        F.regexp_count(value, F.lit(r"\d+")),
        *(F.regexp_count(value, F.lit(separator)) for separator in separators),
        _is_card(value),
        _is_ip(value),
        value.contains("::"),
        value.contains("@"),
        value.rlike(r"(?i)\Wdot\W"),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es|se|fi|no)$"),
        value.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
        ),
    ]
    context_features = [
        F.array(
            *(
                _preceded_by_keyword(left_context, CONTEXT_KEYWORDS[kind])
                for kind in PII_KINDS
            )
        )[candidate["kind"]],
        _preceded_by_keyword(left_context, NON_PII_KEYWORDS),
        candidate["after"].rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
