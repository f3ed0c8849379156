"""Personal data in texts, with Spark's own functions only.

Patterns propose spans, checks such as Luhn's or the remainder by 97 confirm them, and words close by raise or lower
the score. E-mail and IP addresses, payment cards and phone numbers that pass their checks are always reported. Bank
accounts (IBAN) and social security numbers also need a score of at least ``SURE``.

Where a pattern matches is worked out from the lengths of the matches and of the text between them. The patterns never
go back over what they have read, so a long run of letters or digits takes linear time.
"""

from typing import Callable, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SURE = 0.6
_NEAR = 40
_STRIDE = 128


class Kind(NamedTuple):
    """``hint``: a text without this has no match. ``score``: of a confirmed match, before ``context`` adds 0.3."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    context: str
    score: float
    always: bool


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def small_parts(match: Column) -> Column:
    """Whether no number between the dots is over 255."""
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38, 0)") <= 255, F.lit(False)))


def luhn(match: Column) -> Column:
    """Whether the digits in ``match`` pass the check of payment cards."""
    digits = F.reverse(_digits(match))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an IBAN leaves the remainder 1, letters counting as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    values = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, i, F.lit(1))) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


#: Characters of an IBAN by country, as in the registry of ISO 13616 and as banks of other countries use them.
_IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{size - 4}}}+" for size, codes in _IBAN_SIZES.items())
_AT = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_NUMBER = r"(?:\G|(?<![0-9]))"
KINDS = (
    Kind("email", _AT + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), r"mail|contact|write to|reach", 0.9, True),
    Kind("ip", _NUMBER + r"[0-9]++(?:\.[0-9]++){3}", ".", small_parts, r"\bip\b|address|server|host|log", 0.6, True),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "", lambda m: F.length(_digits(m)).between(16, 19) & luhn(m), r"card|visa|master|credit|payment", 0.7, True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(8, 15), r"phone|call|tel|mobile|fax", 0.7, True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "", mod_97, r"iban|account|bank|konto|compte|cuenta", 0.7, False),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", lambda m: F.lit(True), r"ssn|social security", 0.4, False),
)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _strides(values: Column) -> Column:
    """Running sums at every ``_STRIDE``-th value, so that a sum before any value adds up few."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _STRIDE).cast("int")), lambda k: _total(F.slice(values, k * _STRIDE + 1, F.lit(_STRIDE))))


def _before(values: Column, strides: Column, i: Column) -> Column:
    """The sum of the first ``i`` values."""
    whole = F.floor(i / _STRIDE).cast("int")
    return _total(F.slice(strides, F.lit(1), whole)) + _total(F.slice(values, whole * _STRIDE + 1, i % _STRIDE))


def _around(matches: Column, gaps: Column, i: Column) -> Column:
    """The ``_NEAR`` characters on each side of match ``i``, put together from the matches and gaps next to it.

    A match has at least two characters, so half as many matches reach far enough.
    """
    most = _NEAR // 2
    first = F.greatest(i - most, F.lit(0))
    ends = F.zip_with(F.slice(gaps, first + 1, i - first), F.slice(matches, first + 1, i - first), lambda gap, match: F.right(F.concat(F.right(gap, F.lit(_NEAR)), match), F.lit(_NEAR)))
    starts = F.zip_with(F.slice(gaps, i + 2, F.lit(most)), F.slice(matches, i + 2, F.lit(most)), lambda gap, match: F.left(F.concat(F.left(gap, F.lit(_NEAR)), F.coalesce(match, F.lit(""))), F.lit(_NEAR)))
    before = F.concat(F.array_join(ends, ""), F.right(F.element_at(gaps, i + 1), F.lit(_NEAR)))
    return F.concat_ws(" ", F.right(before, F.lit(_NEAR)), F.left(F.array_join(starts, ""), F.lit(_NEAR)))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings``: for each row of ``docs`` the spans found, by kind as in KINDS and then by place.

    A finding has its kind, the code points from ``start`` to before ``stop``, and a score up to 1. Null and empty texts
    have none. Spans of different kinds may overlap; those of one kind do not.
    """
    span = "array<struct<kind: string, start: int, stop: int, score: double>>"
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    found = found.select("doc_id", *[F.when(F.contains("text", F.lit(k.hint)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"m_{k.name}") for k in KINDS], "text")
    found = found.select("doc_id", *[f"m_{k.name}" for k in KINDS], *[F.when(F.size(f"m_{k.name}") > 0, F.split("text", k.pattern, -1)).alias(f"g_{k.name}") for k in KINDS])
    lengths = lambda k: F.transform(F.arrays_zip(F.col(f"m_{k.name}").alias("m"), F.slice(f"g_{k.name}", F.lit(1), F.size(f"m_{k.name}")).alias("g")), lambda x: F.length(x["m"]) + F.length(x["g"]))
    found = found.select("*", *[F.when(F.size(f"m_{k.name}") > 0, lengths(k)).alias(f"l_{k.name}") for k in KINDS])
    found = found.select("*", *[F.when(F.size(f"m_{k.name}") > 0, _strides(F.col(f"l_{k.name}"))).alias(f"s_{k.name}") for k in KINDS])

    def spans(k: Kind) -> Column:
        matches, gaps, lengths, strides = (F.col(f"{part}_{k.name}") for part in "mgls")

        def one(match: Column, i: Column) -> Column:
            start = _before(lengths, strides, i) + F.length(F.element_at(gaps, i + 1))
            near = F.lower(_around(matches, gaps, i))
            score = F.least(F.lit(1.0), F.lit(k.score) + F.when(F.rlike(near, F.lit(k.context)), 0.3).otherwise(0.0))
            return F.when(k.check(match), F.struct(F.lit(k.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("stop"), score.alias("score")))

        kept = F.filter(F.transform(matches, one), lambda x: x.isNotNull() & (F.lit(k.always) | (x["score"] >= SURE)))
        return F.when(F.size(matches) > 0, kept).otherwise(F.array()).cast(span)

    return found.select("doc_id", F.concat(*[spans(k) for k in KINDS]).alias("findings"))
