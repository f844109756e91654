"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each value found is permuted with a key within its own format by a Feistel network:
the two halves of the value are shifted in turn by keyed hashes of each other. Equal
values get equal pseudonyms in all documents, different ones different pseudonyms,
and card numbers, dates and network addresses stay valid. Only Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_PAIRS = "__values_found"

# Values to look for. No part can be matched in more than one way, so long texts cost no backtracking.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Most countries' numbers have one length, so a number that follows is not taken for a part of them.
LENGTHS = {10: "1|7|30|44|52|57|58|63|90|91|92", 9: "27|31|33|34|40|41|48|56|61|351|380|420|971", 8: "45|47|65|852"}
_FIXED = "|".join(rf"(?:{codes})(?:[ .()-]{{0,2}}+\d){{{size}}}(?!\d)" for size, codes in LENGTHS.items())
# Elsewhere a later group that reads as a year, an expiry date or a social security number is not a part.
_OTHER = (
    r"\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,2}"
    r"(?:[ .-]?(?!(?<=[ .-])(?:(?:19|20)\d\d(?![ .]?\d)|\d\d/|\d{3}-\d\d-\d{4}))\d{2,4}){0,2}(?!\d)"
)
PHONE = rf"\+(?:{_FIXED}|{_OTHER})"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
_MONTH = (
    r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
    r"|Nov(?:ember)?|Dec(?:ember)?)"
)
_NUMERIC = [rf"\d{{1,2}}{mark}\d{{1,2}}{mark}(?:\d{{4}}|\d\d)" for mark in ("/", r"\.", "-")]
_YEAR_FIRST = [r"\d{4}/\d{1,2}/\d{1,2}", r"\d{4}\.\d{1,2}\.\d{1,2}"]
_NAMED = [rf"\d{{1,2}}\.? {_MONTH} \d{{4}}", rf"(?<![A-Za-z]){_MONTH} \d{{1,2}},? \d{{4}}"]
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/-])(?<!\d\.)(?:" + "|".join(_YEAR_FIRST + _NUMERIC + _NAMED) + r")(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# Groups of four can hold cards next to other numbers, so all of them are taken and the check digits decide.
FOURS = (
    r"(?<!\d)(?<!\d\.)\d{4}(?:[ -]\d{4}(?!\d|-\d\d-\d\d(?!\d))){3,}+"
    r"(?:[ -]\d{3}(?!\d|-\d\d-\d{4}|[ -]\d{3}[ -]\d{4}))?+"
)
_GROUPINGS = [(4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (6, 13), (8, 8)]
_GROUPED = "|".join("[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in _GROUPINGS)
CARD = rf"{FOURS}|(?<!\d)(?<!\d\.)(?:\d{{13,19}}|{_GROUPED})(?!\d)"
# Numbers without a country: North American ones, and those that begin with the 0 for calls within a country.
AMERICAN = r"(?<![\d-])(?<!\d\.)(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\d-]|\.\d)"
TRUNK = (
    r"(?<![\d-])(?<!\d\.)(?:0[1-9](?:[ .-]\d\d){4}|\(0[1-9]\d{0,3}\) ?\d{3,4}[ -]?\d{3,4}"
    r"|0[1-9]\d{0,3}[ /-]\d{3,4}[ -]?\d{3,4})(?![\d-]|\.\d)"
)
NUMBERS = r"(?=[+(\dJFMASOND])(?:" + "|".join([PHONE, ADDRESS, DATE, SOCIAL, CARD, AMERICAN, TRUNK]) + ")"
ANY = f"{EMAIL}|{NUMBERS}"

_CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def _hash(key: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), value.cast("string")), 256)


def permuted_text(value: Column, key: str) -> Column:
    """Replace letters and digits by others of their kind; one value in, one value out, and back.

    Every character of one half moves within its own kind by a hash of the other half,
    and the halves take turns.
    """

    def shifted(part: Column, other: Column, step: Column) -> Column:
        digest = _hash(key, step, other)

        def move(char: Column, at: Column) -> Column:
            by = F.conv(F.substring(digest, 2 * (at % 32) + 1, F.lit(2)), 16, 10).cast("int")
            out = char
            for kind in _CLASSES:
                place = F.instr(F.lit(kind), char)
                out = F.when(place > 0, F.substring(F.lit(kind), (place - 1 + by) % len(kind) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(_characters(part), move), "")

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b")
    )

    def turn(state: Column, step: Column) -> Column:
        return F.struct(state["b"].alias("a"), shifted(state["a"], state["b"], step).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(high: Column, low: Column, highs: int, lows: int, key: str) -> Column:
    """Permute the pairs (high, low) with 0 <= high < highs and 0 <= low < lows; fields ``a`` and ``b``."""

    def drawn(step: Column, value: Column) -> Column:
        return F.conv(F.substring(_hash(key, step, value), 1, 15), 16, 10).cast("long")

    def turn(state: Column, step: Column) -> Column:
        a = (state["a"] + drawn(step, state["b"])) % highs
        return F.struct(a.alias("a"), ((state["b"] + drawn(-step, a)) % lows).alias("b"))

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _with_digits(value: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``value``, one by one, keeping everything between them."""

    def written(char: Column, at: Column) -> Column:
        place = F.length(_digits(F.substring(value, F.lit(1), at + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(_characters(value), written), "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _email(value: Column, key: str) -> Column:
    ending = F.regexp_extract(value, r"\.[^.]*$", 0)
    return F.concat(permuted_text(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), key), ending)


def _american(digits: Column, key: str) -> Column:
    """Ten digits whose area and exchange begin with 2 to 9, as those of the pseudonym do."""
    area, rest = F.substring(digits, 1, 3).cast("int"), F.substring(digits, 4, 7).cast("int")
    moved = permuted_number(area - 200, rest - 2_000_000, 800, 8_000_000, key)
    return _once(moved, lambda x: F.concat((x["a"] + 200).cast("string"), (x["b"] + 2_000_000).cast("string")))


def _phone(value: Column, key: str) -> Column:
    """Phone numbers keep their country, or the 0 or 1 before the area; with and without it they get one pseudonym."""
    code = F.when(value.startswith("+"), F.regexp_extract(value, rf"^\+({COUNTRY}|\d)", 1))
    country = F.coalesce(code, F.regexp_extract(_digits(value), r"^(0|1|)", 1))
    own = F.substring(_digits(value), F.length(country) + 1, F.length(value))
    american = country.isin("", "1") & own.rlike(r"^[2-9]\d\d[2-9]\d{6}$")
    return _with_digits(value, F.concat(country, F.when(american, _american(own, key)).otherwise(permuted_text(own, key))))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    moved = permuted_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16, key)

    def dotted(pair: Column) -> Column:
        both = [pair["a"], pair["b"]]
        return F.concat_ws(".", *[f(x).cast("string") for x in both for f in (lambda n: F.shiftright(n, 8), lambda n: n % 256)])

    return F.when(F.forall(parts, lambda x: x < 256), _once(moved, dotted)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates from 1800 to 2199, or of one century if the year has two digits, in the form they are written in.

    Four hundred years have 189 * 773 days, and the century from 2000 on has 25 * 1461.
    With strokes or hyphens the month comes first unless only the other order gives a date.
    """
    mark = F.regexp_extract(value, r"^\d+([/.-])\d", 1)
    padded = value.rlike(r"^(?:\d{4}.)?\d\d[/.-]\d\d(?:[/.-]|$)")
    day, month = F.when(padded, "dd").otherwise("d"), F.when(padded, "MM").otherwise("M")
    year = F.when(value.rlike(r"\d{4}$"), "yyyy").otherwise("yy")
    name = F.when(value.rlike("[A-Za-z]{4}"), "MMMM").otherwise("MMM")
    day_first, month_first = F.concat(day, mark, month, mark, year), F.concat(month, mark, day, mark, year)
    form = (
        F.when(value.rlike(r"^\d{4}"), F.concat(F.lit("yyyy"), mark, month, mark, day))
        .when(value.rlike("^[A-Z]"), F.concat(name, F.lit(" d"), F.when(value.contains(","), ",").otherwise(""), F.lit(" yyyy")))
        .when(value.rlike("[A-Z]"), F.concat(F.lit("d"), F.when(value.contains("."), ".").otherwise(""), F.lit(" "), name, F.lit(" yyyy")))
        .when((mark != ".") & F.call_function("try_to_date", value, month_first).isNotNull(), month_first)
        .otherwise(day_first)
    )

    def moved(form: Column) -> Column:
        def within(first: str, highs: int, lows: int) -> Column:
            start = F.lit(first).cast("date")
            at = F.datediff(F.call_function("try_to_date", value, form), start)
            pair = permuted_number(F.floor(at / lows), at % lows, highs, lows, key)
            new = _once(pair, lambda x: F.call_function("date_format", F.date_add(start, (x["a"] * lows + x["b"]).cast("int")), form))
            return F.when(at.between(0, highs * lows - 1), new).otherwise(value)

        return F.when(form.contains("yyyy"), within("1800-01-01", 189, 773)).otherwise(within("2000-01-01", 25, 1461))

    return _once(form, moved)


def _social(value: Column, key: str) -> Column:
    """Social security numbers: areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.split(value, "-")[k].cast("int") for k in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    high = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    moved = permuted_number(high, serial - 1, 898 * 99, 9999, key)

    def written(x: Column) -> Column:
        place = F.floor(x["a"] / 99) + 1
        return F.concat_ws(
            "-", _padded(place + (place >= 666).cast("int"), 3), _padded(x["a"] % 99 + 1, 2), _padded(x["b"] + 1, 4)
        )

    return F.when(valid, _once(moved, written)).otherwise(value)


def _card(value: Column, key: str) -> Column:
    """Card numbers with a right check digit; the pseudonym gets the right one, too."""
    digits = _digits(value)
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)

    def checked(new: Column) -> Column:
        last = F.filter(
            F.sequence(F.lit(0), F.lit(9)),
            lambda d: F.call_function("luhn_check", F.concat(new, d.cast("string"))),
        )[0]
        return F.concat(new, last.cast("string"))

    return F.when(F.call_function("luhn_check", digits), _with_digits(value, _once(body, checked))).otherwise(value)


def _cards(value: Column, key: str) -> Column:
    """The card numbers among groups of four digits: the first four groups with a right check digit, and so on.

    Numbers of 19 digits end in a group of three, which is otherwise a number of its own.
    """
    groups = F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("held"))

    def taken(state: Column, group: Column) -> Column:
        every = F.concat(state["held"], group)
        passed = F.when(F.length(_digits(every)) == 20, F.substring(every, 1, 5)).otherwise("")

        def judged(held: Column) -> Column:
            card = F.length(_digits(held)).isin(16, 19) & F.call_function("luhn_check", _digits(held))
            done = F.concat(state["done"], passed, F.when(card, _card(held, key)).otherwise(""))
            return F.struct(done.alias("done"), F.when(card, "").otherwise(held).alias("held"))

        return _once(F.substring(every, F.length(passed) + 1, F.length(every)), judged)

    return F.aggregate(groups, start, taken, lambda s: F.concat(s["done"], s["held"]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ANY matches; a value that is not valid stays as it is."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(rf"^(?:\+.*|{AMERICAN}|{TRUNK})$"), _phone(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
        .when(value.rlike(f"^(?:{FOURS})$"), _cards(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in every whole ``text``; all other columns stay.

    E-mail addresses, phone numbers, IPv4 addresses, dates, social security numbers and
    card numbers get pseudonyms. Adds ``n_pseudonyms``, the number
    of values that changed. NULL texts stay NULL with 0. Keep ``key`` secret: whoever
    has it can link values back.
    """
    whole = F.col("text").cast("string")
    pattern = F.when(whole.contains("@"), ANY).otherwise(NUMBERS)  # few texts can hold an e-mail address
    found = F.regexp_extract_all(whole, pattern, F.lit(0))
    values = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    pairs = documents.withColumn(_PAIRS, values)
    between = F.split(whole, pattern, -1)
    new = F.transform(F.col(_PAIRS), lambda p: p["new"])
    text = F.when(F.size(_PAIRS) > 0, F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(F.col("text"))
    changed = F.size(F.filter(F.col(_PAIRS), lambda p: p["old"] != p["new"]))
    out = pairs.withColumn("n_pseudonyms", F.coalesce(F.when(F.col("text").isNotNull(), changed), F.lit(0)))
    return out.withColumn("text", text).drop(_PAIRS)
