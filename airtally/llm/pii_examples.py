"""Generate synthetic annotated sentences for training a span model without real PII.

If you have your own annotated documents, pass those to `fit_span_model` instead.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_sum,
)

# Template placeholders, each replaced by a random character. `=` is replaced by a Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "&": "0123456789abcdef",
}

# Templates labelled as PII unless the context indicates otherwise.
_PII_TEMPLATES = {
    "email": (
        "?????.????@??ü???.de",
        "??é??@??????.fr",
        "???? [at] ?????? [dot] com",
        "??????(at)?????.??",
        "???.????? at ????? dot org",
        "?????## AT ???? DOT ??? DOT ???",
        "?????? @ ???????.net",
    ),
    "ip": (
        "2001:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&:0:&&:&&&:&:&&&&:&&",
        "2&&&:&&&::&&&&:&&&",
        "2001:&&&::&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#[.]%",
    ),
    "card": (
        "4##############=",
        "5##############=",
        "37############=",
        "6011###########=",
        "4### #### #### ###=",
        "5###-####-####-###=",
        "4###.####.####.###=",
        "5###/####/####/###=",
        "34## ###### ####=",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# ### ### ####",
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-8##-%##-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "(0%#) #### ####",
        "+%# %#/#######",
    ),
}
# Templates labelled as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("?????? at ???????.com", "???.???? at ?????.org"),
    "card": ("4### #### #### ####", "5###############"),
    "phone": (
        "%#########",
        "%##-####",
        "%## ### ###",
        "%## ### ####",
        "0%#/#######",
        "0%## ######",
    ),
}
# Hard negatives that resemble PII: prose, times, versions, dates, amounts and ISBNs.
_NON_PII_TEMPLATES = {
    "email": (
        "????? at ????.????",
        "???? at ##.##",
        "?????? @ #.##",
        "??? at ??????.py",
    ),
    "ip": ("1#:3#:4#", "#:2#:1#", "&&::&&&", "%##.9##.#.###", "1#:3#:4#:###"),
    "card": (
        "1############",
        "978##########",
        "19## 19## 20## 20##",
        "20################",
    ),
    "phone": (
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-1#-2# 1#",
        "19##-20##",
        "19## - 20##",
        "%####.##",
        "%.#######",
        "0.########",
        "%.###.###",
        "%# ### ###",
        "978-#-##-######-#",
        "% % % % % %",
        "1##.%#.1##.%#",
        "%#.%#.%.1##",
    ),
}
_NEUTRAL_PREFIXES = (
    "",
    "see",
    "and then",
    "it was",
    "(",
    "we noted",
    "siehe",
    "voir",
    "Thanks.\n",
)
_SEPARATORS = (" ", ": ", " number is ", " no. ", " me on ")
_SUFFIXES = ("", ".", " and so on", ", thanks", ")", "\nNext line", " today")


def _sample_element(options: Column, *salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")]


def _sample_literal(options: tuple[str, ...], salt: str) -> Column:
    return _sample_element(F.split(F.lit("|".join(options)), r"\|"), F.lit(salt))


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(item) for pair in _PLACEHOLDERS.items() for item in pair)
    )

    def sample_char(symbol: Column, index: Column) -> Column:
        return _sample_element(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), index
        )

    return F.array_join(F.transform(F.split(template, ""), sample_char), "")


def generate_annotated_examples(
    spark: SparkSession, num_rows: int = 8_000
) -> DataFrame:
    """Generate `(text, spans)` sentences, each containing one value that may or may not be PII."""
    templates = tuple(
        f"{family}~{kind}~{template}"
        for family, templates_by_kind in (
            ("telling", _PII_TEMPLATES),
            ("cued", _AMBIGUOUS_TEMPLATES),
            ("none", _NON_PII_TEMPLATES),
        )
        for kind, kind_templates in templates_by_kind.items()
        for template in kind_templates
    )
    family, kind, template = (
        F.split(_sample_literal(templates, "layout"), "~")[i] for i in range(3)
    )
    samples = spark.range(num_rows).select(
        "id",
        family.alias("family"),
        kind.alias("kind"),
        _fill_template(template).alias("draft"),
        _sample_literal(("cue", "neutral", "neutral", "other"), "setting").alias(
            "setting"
        ),
    )

    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(F.col("draft")), F.lit("0"))), 10
    )
    value = F.replace("draft", F.lit("="), check_digit.cast("string"))
    keyword = F.coalesce(
        *(
            F.when(
                F.col("kind") == pii_kind,
                _sample_literal(CONTEXT_KEYWORDS[pii_kind], "cue"),
            )
            for pii_kind in PII_KINDS
        )
    )
    separator = _sample_literal(_SEPARATORS, "joint")
    prefix = (
        F.when(F.expr("setting = 'cue'"), F.concat(keyword, separator))
        .when(
            F.expr("setting = 'other'"),
            F.concat(_sample_literal(NON_PII_KEYWORDS, "other"), separator),
        )
        .otherwise(F.concat(_sample_literal(_NEUTRAL_PREFIXES, "neutral"), F.lit(" ")))
    )
    is_pii = F.expr(
        "family = 'telling' AND (setting != 'other' OR kind != 'phone')"
        " OR family = 'cued' AND setting = 'cue'"
    )
    suffixes_with_units = _SUFFIXES * 4 + tuple(f" {unit}" for unit in UNITS)
    suffix = F.when(is_pii, _sample_literal(_SUFFIXES, "end")).otherwise(
        _sample_literal(suffixes_with_units, "end")
    )
    span = F.struct(
        "kind",
        F.length(prefix).alias("start"),
        (F.length(prefix) + F.length("draft")).alias("end"),
    )
    spans = F.when(is_pii, F.array(span)).otherwise(F.array())
    return samples.select(
        F.concat(prefix, value, suffix).alias("text"), spans.alias("spans")
    )
