"""Format-preserving pseudonyms for personal data and credentials in texts.

A value is turned into a list of symbols, each with its own radix, and a keyed
Feistel network permutes the lists: every round adds a keyed digest of one half
to the other. Equal values get equal pseudonyms in every document, different
values different ones, and the pseudonym has the format of the value. All of it
is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table

ROUNDS = 8
# The key of jobs whose session does not set one; everybody knows it.
KEY, KEY_SETTING = "reviewlens", "spark.reviewlens.pseudonymKey"

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
# How dates are written, how they are read, and how their pseudonyms are written. The
# first form that fits counts, so 05/06/2001 is read with the day first.
DATES = [
    (rf"{YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)", "yyyy-MM-dd", "yyyy-MM-dd"),
    (rf"{DAY}\.{MONTH}\.{YEAR}(?!\d)", "d.M.yyyy", "dd.MM.yyyy"),
    (rf"{DAY}/{MONTH}/{YEAR}(?!\d)", "d/M/yyyy", "dd/MM/yyyy"),
    (rf"{MONTH}/{DAY}/{YEAR}(?!\d)", "M/d/yyyy", "MM/dd/yyyy"),
]
DATE = "(?:" + "|".join(pattern for pattern, _, _ in DATES) + ")"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
CARD = r"\d(?:[ -]?\d){12,18}(?![\d])"
NATIONAL_ID = r"\d{3}-\d{2}-\d{4}(?!\d)"
CLOUD_KEY = r"AKIA[0-9A-Z]{16}(?![0-9A-Z])"
LABEL = r"""(?i:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}["']?"""
# Up to the closing quote, or else up to white space or any quote, without the punctuation of the sentence.
SECRET = r"""(?:(?<=")[^"\r\n]{8,}+(?=")|(?<=')[^'\r\n]{8,}+(?=')|[^\s"']{7,}[^\s"'.,;:!?)\]}>])"""
CREDENTIAL = LABEL + SECRET
PERSONAL = r"(?<![\p{L}\p{N}._%+-])(?:" + "|".join(
    [EMAIL, IP, DATE, CARD, PHONE, NATIONAL_ID, CLOUD_KEY, CREDENTIAL]) + ")"
# Every value above holds one of these, which most texts lack.
HINT = r"[0-9@]|[=:]"
# Days from FIRST_DAY to 2099-12-31: 17 * 4,297.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(symbols: Column, key: str) -> Column:
    """Permute an array of structs (v, q) with 0 <= v < q within all such arrays."""
    def one_round(state: Column, r: Column) -> Column:
        other = F.array_join(F.transform(
            F.filter(state, lambda s, i: i % 2 != r % 2), lambda s: s["v"].cast("string")), " ")
        seed = F.concat_ws(":", F.lit(key), r.cast("string"), F.size(state).cast("string"), other)

        def masks(seed: Column) -> Column:
            # A digest masks 25 symbols; half of all are masked in a round.
            return F.transform(F.sequence(F.lit(0), F.floor(F.size(state) / 50).cast("int")),
                               lambda n: F.sha2(F.concat_ws(":", seed, n.cast("string")), 512))

        def add(found: Column) -> Column:
            def mask(i: Column) -> Column:
                place = F.floor(i / 2).cast("int") % 25
                return F.conv(F.substring(F.get(found, F.floor(i / 50).cast("int")), place * 5 + 1, F.lit(5)), 16, 10).cast("int")

            return F.transform(state, lambda s, i: F.when(i % 2 == r % 2, F.struct(
                ((s["v"] + mask(i)) % s["q"]).alias("v"), s["q"].alias("q"))).otherwise(s))

        return let(let(seed, masks), add)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, one_round)


def symbol(v: Column, q: Column) -> Column:
    return F.struct(v.cast("int").alias("v"), q.cast("int").alias("q"))


def permute_letters(value: Column, key: str) -> Column:
    """Digits become digits, ASCII letters letters of the same case; the rest stays."""
    first = [("0", "9"), ("a", "z"), ("A", "Z")]

    def base(c: Column) -> Column:
        kind = F.lit(None).cast("int")
        for low, high in first:
            kind = F.when(c.between(low, high), ord(low)).otherwise(kind)
        return kind

    def encode(c: Column) -> Column:
        return symbol(F.coalesce(F.ascii(c) - base(c), F.lit(0)),
                      F.when(c.between("0", "9"), 10).when(base(c).isNotNull(), 26).otherwise(1))

    def decode(letters: Column) -> Column:
        return F.array_join(F.zip_with(letters, permute(F.transform(letters, encode), key), lambda c, s: F.when(
            base(c).isNull(), c).otherwise(F.chr(base(c) + s["v"]))), "")

    return let(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), decode)


def permute_address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: symbol(o, F.lit(256)))
    return F.array_join(F.transform(permute(octets, key), lambda s: s["v"].cast("string")), ".")


def permute_date(value: Column, key: str) -> Column:
    """A day from 1900 to 2099 becomes another, written in the same form; null if there is no such day.

    One day has one pseudonym, in whatever form it is written.
    """
    read, form = F.lit(None).cast("date"), F.lit(None).cast("string")
    for pattern, reading, writing in reversed(DATES):
        fits = value.rlike(f"^{pattern}$")
        read, form = F.when(fits, F.try_to_date(value, reading)).otherwise(read), F.when(fits, writing).otherwise(form)
    return let(F.struct(F.date_diff(read, F.lit(FIRST_DAY).cast("date")).alias("day"), form.alias("form")),
               lambda found: _other_day(found["day"], found["form"], key))


def _other_day(day: Column, form: Column, key: str) -> Column:
    high, low = DAY_RADICES
    parts = F.array(symbol(F.floor(day / low), F.lit(high)), symbol(day % low, F.lit(low)))
    return F.when(day.isNotNull(), let(permute(parts, key), lambda s: F.call_function("date_format", F.date_add(
        F.lit(FIRST_DAY).cast("date"), F.get(s, F.lit(0))["v"] * low + F.get(s, F.lit(1))["v"]), form)))


def check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid (Luhn), for the digits before it."""
    backwards = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return ((F.lit(10) - total % 10) % 10).cast("string")


def permute_card(value: Column, key: str) -> Column:
    """A valid card number becomes another valid one; other long numbers change in all digits."""
    front = F.substring(value, F.lit(1), F.length(value) - 1)
    return F.when(check_digit(front) == F.right(value, F.lit(1)), let(
        permute_letters(front, key), lambda p: F.concat(p, check_digit(p)))).otherwise(permute_letters(value, key))


def pseudonym(value: Column, key: str = KEY) -> Column:
    """The pseudonym of one value that PERSONAL matched; dates that do not exist stay."""
    def only(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    label = F.regexp_extract(value, "^" + LABEL, 0)
    return (F.when(only(IP), permute_address(value, key))
            .when(only(DATE), F.coalesce(permute_date(value, key), value))
            .when(only(CARD), permute_card(value, key))
            .when(value.rlike("^" + LABEL), F.concat(label, permute_letters(
                F.substring(value, F.length(label) + 1, F.length(value)), key)))
            .otherwise(permute_letters(value, key)))


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; all other columns stay.

    The text is cut at the matches and put together again with their
    pseudonyms, so everything between them is unchanged. Texts without a match,
    empty and null texts stay as they are. Pass a secret ``key`` or set it in the
    session as KEY_SETTING: whoever knows it can undo the pseudonyms.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, KEY)
    text = F.col("text")
    between, found = F.split(text, PERSONAL, -1), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    replaced = F.array_join(F.zip_with(between, found, lambda b, m: F.concat(
        b, F.when(m.isNull(), "").otherwise(pseudonym(m, key)))), "")
    return docs.withColumn("text", F.when(text.rlike(HINT) & text.rlike(PERSONAL), replaced).otherwise(text))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs)
