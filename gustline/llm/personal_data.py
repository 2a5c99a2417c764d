"""Finds personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

All of it is Spark SQL expressions. The patterns never step back over what they have read, so that a run of a million
digits or letters takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
NEAR = 40
CONTEXT_GAIN = 0.25
LEAST_SCORE = 0.5


class Kind(NamedTuple):
    name: str
    #: A Java pattern. \\G lets a match begin where the last one ended, inside a run of its characters.
    pattern: str
    confirm: Callable[[Column], Column]
    #: Score of a confirmed span without context.
    score: float
    context: str
    #: Takes the span from what group 1 saw, where a pattern reads only the first four characters and looks ahead.
    ahead: Callable[[Column], Column] | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit(text: Column, at: Column) -> Column:
    return F.ascii(F.substring(text, at, F.lit(1))) - 48


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others by Luhn's rule."""
    def add(total: Column, i: Column) -> Column:
        digit = _digit(digits, F.length(digits) - i)
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number with its country code in front passes ISO 7064 mod 97-10."""
    code = F.regexp_replace(iban, " ", "")
    code = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        value = _digit(code, i)
        return F.when(value < 10, rest * 10 + value).otherwise(rest * 100 + value - 7) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add) == 1


#: Country codes with the length of their account numbers.
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18
FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24
ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23
ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
"""


def account_number(seen: Column) -> Column:
    """The words from the first on that pass as an account number, or null: those of the country's length, else the most."""
    words = F.split(seen, " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    length = lambda x: F.length(F.regexp_replace(x, " ", ""))
    valid = F.filter(starts, lambda x: (length(x) >= 15) & mod97(x))
    usual = F.filter(valid, lambda x: F.lit(IBAN_LENGTHS).contains(F.concat(F.substring(x, 1, 2), length(x).cast("string"))))
    return F.coalesce(F.try_element_at(usual, F.lit(1)), F.try_element_at(valid, F.lit(-1)))


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

#: Kinds whose confirmed spans always count, whatever their context.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write to|reach"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"), 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)), 0.6, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.6, r"phone|\btel|call|mobile|fax"),
)

#: Kinds that a checksum or the words nearby must support.
SUPPORTED = (
    Kind("iban", r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b))[A-Z]{2}[0-9]{2}", lambda m: m.isNotNull(), 0.7,
         "iban|account|bank|transfer", account_number),
    Kind("local_phone", r"(?<![0-9(+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, r"phone|\btel|call|mobile|fax"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in order, with positions in code points, the end exclusive."""
    pattern = F.lit(kind.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(1 if kind.ahead else 0))
    pairs = F.zip_with(F.transform(matches, kind.ahead) if kind.ahead else matches, F.split(text, kind.pattern, -1),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        begin = F.greatest(start - NEAR, F.lit(0))
        nearby = F.lower(F.substring(text, begin + 1, end - begin + NEAR))
        score = F.lit(kind.score) + F.when(nearby.rlike(kind.context), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        good = pair["match"].isNotNull() & kind.confirm(pair["match"]) & (score >= LEAST_SCORE)
        if kind.ahead:  # a span may hold what looks like the start of another
            good &= start >= F.coalesce(F.try_element_at(state["spans"], F.lit(-1))["end"], F.lit(0))
        return F.struct((start + 4 if kind.ahead else F.coalesce(end, state["at"])).alias("at"),
                        F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(pairs, state, add, lambda state: state["spans"])


def personal_data(text: Column) -> tuple[Column, Column]:
    """Spans of the base kinds and of the supported kinds, each an array of (kind, start, end, score).

    Ordered by kind as listed above, then by start. Null and empty texts have none. A supported span that overlaps a
    base span is left out.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*(_spans(text, kind) for kind in BASE))
    return base, F.concat(*(_spans(text, kind) for kind in SUPPORTED))


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``base_spans`` and ``more_spans``; columns of these names are replaced."""
    base, more = personal_data(F.col(text_col))
    found = docs.withColumns({"base_spans": base, "more_spans": more})
    apart = F.filter("more_spans", lambda x: ~F.exists("base_spans", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return found.withColumn("more_spans", apart)
