"""Replacing personal data by pseudonyms of the same format.

Card, phone and social security numbers, dates, network and mail addresses are
found by pattern and validated.  A keyed Feistel network then permutes each
within its format: digits become digits, letters letters, a date a date, and a
card number keeps a right check digit.  Being a permutation, it maps equal
values to equal pseudonyms in every document, and different ones apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rounds of the network; each changes one half by a keyed hash of the other.
ROUNDS = 8

_EMAIL = r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
#: Patterns of dates and how Spark writes them.
_DATES = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd", r"\d{4}/\d\d/\d\d": "yyyy/MM/dd", r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d-\d\d-\d{4}": "dd-MM-yyyy", r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
}
_DATE = "|".join(_DATES)
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]\d{2,4}){2,4}"
#: No area 000, 666 or from 900, no group 00 and no serial number 0000 was ever given out.
_SOCIAL = r"(?!000|666|9)\d{3}(?:-(?!00)\d\d-| (?!00)\d\d )(?!0000)\d{4}"
_OTHER = rf"(?:{_ADDRESS}|{_DATE}|{_PHONE}|{_SOCIAL})(?![A-Za-z0-9_]|[.-]\d)"
#: A group of digits that no letter or decimal point follows, also not after a hyphen.
_GROUP = r"\d++(?!-?[A-Za-z_]|\.\d|-\d++(?:[A-Za-z_]|\.\d))"
#: Groups of digits, 13 or more in all, up to the next value of another kind; card numbers are sought among them.
_CARDS = rf"(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:(?:-| (?!{_OTHER})){_GROUP})*+"
#: Everything that may be personal data; longer formats come before those they start with.
PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}._%+-]){_EMAIL}"
    rf"|(?<![A-Za-z0-9_.-])(?:{_OTHER}|{_CARDS})"
)


def _hash(key: str, kind: str, i: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), i.cast("string"), half.cast("string")), 256)


def _network(key: str, kind: str, left: Column, right: Column, change: Callable[[Column, Column, int], Column]) -> Column:
    """Runs the rounds on two halves; ``change(half, hash, side)`` must be undoable given the hash."""

    def step(halves: Column, i: Column) -> Column:
        new = change(halves["left"], _hash(key, kind, i, halves["right"]), 0)
        other = change(halves["right"], _hash(key, kind, -i, new), 1)
        return F.struct(new.alias("left"), other.alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), F.struct(left.alias("left"), right.alias("right")), step)


def permute_text(text: Column, key: str, kind: str) -> Column:
    """Permutes strings of one shape: digits and letters among themselves, all else stays."""

    def shifted(half: Column, by: Column, _: int) -> Column:
        def one(char: Column, i: Column) -> Column:
            at = (2 * F.pmod(i, F.lit(28)) + 1).cast("int")
            step = F.conv(F.substring(by, at, F.lit(8)), 16, 10).cast("long")
            code = F.ascii(char)
            turn = lambda first, size: F.char(first + F.pmod(code - first + step, F.lit(size)))
            return (
                F.when(char.between("0", "9"), turn(48, 10)).when(char.between("a", "z"), turn(97, 26))
                .when(char.between("A", "Z"), turn(65, 26)).otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    done = _network(key, kind, F.substring(text, F.lit(1), middle), F.substring(text, middle + 1, F.length(text)), shifted)
    return F.concat(done["left"], done["right"])


def permute_number(number: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Permutes the whole numbers below the product of ``sizes``."""

    def shifted(half: Column, by: Column, side: int) -> Column:
        return F.pmod(half + F.conv(F.substring(by, 1, 15), 16, 10).cast("long"), F.lit(sizes[side]))

    done = _network(key, kind, F.floor(number / sizes[1]), F.pmod(number, F.lit(sizes[1])).cast("long"), shifted)
    return done["left"] * sizes[1] + done["right"]


def _email(found: Column, key: str) -> Column:
    name = F.substring_index(found, "@", 1)
    return F.concat(permute_text(name, key, "mail"), F.lit("@"), F.substring_index(found, "@", -1))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = F.array(permute_number(number, (65536, 65536), key, "address"))
    dotted = F.transform(new, lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), dotted[0])


def _date(found: Column, key: str, shape: str) -> Column:
    """Dates of the years 1900 to 2099, permuted within their century."""
    day = F.try_to_date(found, shape)
    out = F.lit(None).cast("string")
    # The days of each century as a product of two numbers.
    for century, sizes in ((1900, (92, 397)), (2000, (75, 487))):
        first = F.make_date(F.lit(century), F.lit(1), F.lit(1))
        new = permute_number(F.date_diff(day, first).cast("long"), sizes, key, f"date{century}")
        inside = F.year(day).between(century, century + 99)
        out = F.when(inside, F.date_format(F.date_add(first, new.cast("int")), shape)).otherwise(out)
    return out


def _card(found: Column, key: str) -> Column:
    """Keeps the first digit, which names the issuer, and sets the last one right."""
    digits = lambda text: F.regexp_replace(text, "[^0-9]", "")
    body = F.concat(
        F.substring(found, 1, 1), permute_text(F.substring(found, F.lit(2), F.length(found) - 2), key, "card")
    )
    whole = F.transform(
        F.array(body),
        lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), lambda c: F.call_function("luhn_check", digits(c)))[0],
    )[0]
    return F.when(F.call_function("luhn_check", digits(found)), whole)


def _cards(found: Column, key: str) -> Column:
    """Structs (old, new) that make up groups of digits; ``new`` is null for those that are no card number.

    From left to right, the longest run of whole groups with a right check
    digit is a card number.  Groups of one or two digits count at the very
    start only, else columns of small numbers would often pass by chance.
    """
    small = "(?<![0-9])[0-9]{1,2}(?![0-9])"
    groups = F.array(F.regexp_extract_all(found, F.lit("[ -]?[0-9]+"), F.lit(0)))

    def valid(run: Column, first: Column) -> Column:
        digits = F.regexp_replace(run, "[^0-9]", "")
        return F.length(digits).between(13, 19) & (first | ~run.rlike(small)) & F.call_function("luhn_check", digits)

    def longest(all_groups: Column, i: Column) -> Column:
        ends = F.sequence(F.least(F.size(all_groups), i + 19), i + 1, F.lit(-1))
        runs = F.transform(ends, lambda end: F.struct(end.alias("end"), F.array_join(F.slice(all_groups, i + 1, end - i), "").alias("text")))
        return F.get(F.filter(runs, lambda run: valid(run["text"], i == 0)), F.lit(0))

    def add(done: Column, step: Column) -> Column:
        part = lambda text, card: F.struct(text.alias("old"), F.lit(card).alias("card"))
        gap = F.regexp_extract(step["run"]["text"], "^[ -]?", 0)
        card = F.array(part(gap, False), part(F.regexp_replace(step["run"]["text"], "^[ -]", ""), True))
        return (
            F.when(step["i"] < done["next"], done)
            .when(step["run"].isNotNull(), F.struct(step["run"]["end"].alias("next"), F.concat(done["parts"], card).alias("parts")))
            .otherwise(F.struct((step["i"] + 1).alias("next"), F.concat(done["parts"], F.array(part(step["group"], False))).alias("parts")))
        )

    steps = F.transform(
        groups,
        lambda g: F.transform(g, lambda group, i: F.struct(i.alias("i"), group.alias("group"), longest(g, i).alias("run"))),
    )[0]
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<old:string,card:boolean>>").alias("parts"))
    parts = F.aggregate(steps, start, add, lambda done: done["parts"])
    return F.transform(parts, lambda p: F.struct(p["old"].alias("old"), F.when(p["card"], _card(p["old"], key)).alias("new")))


def _phone(found: Column, key: str) -> Column:
    """Keeps the country code."""
    code = F.regexp_extract(found, r"^\+\d{1,3}[ .-]?", 0)
    return F.concat(code, permute_text(F.substring(found, F.length(code) + 1, F.length(found)), key, "phone"))


def pseudonyms(found: Column, key: str) -> Column:
    """Structs (old, new) that make up a match of ``PATTERN``; ``new`` is null for what isn't valid personal data."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    single = (
        F.when(F.contains(found, F.lit("@")), _email(found, key))
        .when(whole(_ADDRESS), _address(found, key))
    )
    for pattern, shape in _DATES.items():
        single = single.when(whole(pattern), _date(found, key, shape))
    single = (
        single.when(whole(_PHONE), _phone(found, key))
        .when(whole(_SOCIAL), permute_text(found, key, "social"))
    )
    one = F.array(F.struct(found.alias("old"), single.alias("new")))
    return F.when(F.contains(found, F.lit("@")) | whole(_OTHER), one).otherwise(_cards(found, key))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in column text, and n_replaced, the number of values replaced, added or replaced.

    All other columns and rows stay as they are.  A null text stays null.
    Matches that fail validation, such as a card number with a wrong check
    digit or a 31st of February, stay in the text, and so do phone numbers
    written as plain digits, which nothing tells from other numbers.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    kept = [c for c in docs.columns if c != "n_replaced"]
    likely = F.col("text").rlike("[0-9@]")
    parts = docs.select(*kept).withColumn(
        "_found", F.when(likely, F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    )
    parts = parts.withColumn("_new", F.transform("_found", lambda f: pseudonyms(f, key)))
    between = F.split("text", PATTERN, -1)
    joined = lambda new: F.array_join(F.transform(new, lambda n: F.coalesce(n["new"], n["old"])), "")
    merged = F.zip_with(between, "_new", lambda b, new: F.concat(b, F.coalesce(joined(new), F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(merged, "")).otherwise(F.col("text"))
    replaced = F.when(F.size("_found") > 0, F.size(F.filter(F.flatten("_new"), lambda n: n["new"].isNotNull()))).otherwise(0)
    return parts.select(*[text.alias("text") if c == "text" else c for c in kept], replaced.alias("n_replaced"))
