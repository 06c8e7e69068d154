"""Personal data in texts, found with DataFrame functions only.

A regular expression proposes spans of each kind, a check of the digits confirms
them, and words nearby raise the score. Kinds with a fixed shape count on their
own; a kind whose shape also fits harmless numbers counts only with such words.

The patterns start at the beginning of a run of fitting characters and never
give characters back, so the work grows with the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
FOUND = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a string every text with it holds, the check and the scores."""

    name: str
    pattern: str
    needs: str
    words: str
    score: float
    raised: float = 0.15


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    figures = F.filter(F.split(F.reverse(digits(value)), ""), lambda c: c != "")

    def term(c: Column, i: Column) -> Column:
        n = c.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, n * 2 - 9).otherwise(n * 2)

    return F.aggregate(F.transform(figures, term), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    letters = F.filter(F.split(turned, ""), lambda c: c != "")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(letters, F.lit(0), add) == 1


KINDS = [
    Kind("email", EMAIL, "@", "mail|contact|write", 0.8),
    Kind("ip", ADDRESS, ".", "address|server|host", 0.7),
    Kind("card", CARD, "", "card|visa|credit|payment", 0.8),
    Kind("phone", PHONE, "+", "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", ACCOUNT, "", "iban|account|bank", 0.8),
    Kind("ssn", SOCIAL, "-", "ssn|social security|insurance", 0.4, 0.4),
]
CONFIRMED = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
    "card": luhn,
    "phone": lambda v: F.length(digits(v)).between(9, 15),
    "iban": mod97,
    "ssn": lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"),
}


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start (code points from 0) and value."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        one = F.array(F.struct(at.alias("start"), pair["value"].alias("value")))
        return F.struct((at + F.coalesce(F.length(pair["value"]), F.lit(0))).alias("at"),
                        F.when(pair["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], one))
                        .alias("found"))

    return F.aggregate(pairs, start, add, lambda state: state["found"])


def _findings(text: Column, kind: Kind, least: float, reach: int) -> Column:
    """Confirmed spans of one kind with their scores."""
    def scored(m: Column) -> Column:
        first = F.greatest(m["start"] - reach, F.lit(0))
        near = F.lower(F.substring(text, first + 1, m["start"] - first + F.length(m["value"]) + reach))
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"),
                        (m["start"] + F.length(m["value"])).alias("end"),
                        F.when(near.rlike(kind.words), kind.score + kind.raised).otherwise(kind.score).alias("score"))

    confirmed = F.filter(matches(text, kind.pattern), lambda m: CONFIRMED[kind.name](m["value"]))
    found = F.filter(F.transform(confirmed, scored), lambda f: f["score"] >= least)
    possible = text.contains(kind.needs) if kind.needs in "@+" and kind.needs else text.rlike("[0-9]")
    return F.when(possible, found.cast(FOUND)).otherwise(F.array().cast(FOUND))


def find_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5, reach: int = 40) -> DataFrame:
    """``docs`` with findings: (kind, start, end, score) by kind as listed in ``KINDS``, then start.

    Positions count code points, the end exclusive. Findings that score under ``least`` are left
    out. A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("findings", F.concat(*[_findings(whole, kind, least, reach) for kind in KINDS]))
