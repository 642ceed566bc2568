"""Personal data replaced by surrogates of the same type and layout.

A keyed hash of what was found decides its surrogate, so the same address,
number or name gets the same one everywhere, and nobody without the key can
compute it. Layout, script, country code, top-level domain and a name's ending (which carries
its gender) stay. All surrogates of a corpus are checked against each other and
against the data found: a clash gets another one.

Names are found by a title before one or two capitalised words of two letters or
more. Each of these words is then replaced wherever it stands in that document,
so "Mr John Smith", "Mr Smith" and a later "John" still agree; a month or colour
that is somebody's name there changes too. Not found are names that never follow
a title in their document, initials, further words of a name, what follows a
hyphen or an apostrophe, and names in scripts without capitals. Phone numbers are
found with a country code, with an area code in brackets, in North American
groups (3-3-4) or with a leading 0; other national numbers look like any number.
Keys without a known beginning need 32 letters and digits, or 40 with + and /.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.llm.storage import table, with_row_numbers, written

#: The setting that holds the key of the surrogates. Its name makes Spark hide the value where it lists settings.
KEY_SETTING = "spark.habitus.surrogates.secret"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Doctor|Prof|Professor|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
#: Beginnings of keys that tell who issued them. They stay.
ISSUERS = r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|hf_|npm_|xox[abeoprs]-|[spr]k_(?:live|test)_|sk-|AIza"
_KEYS = (
    r"[0-9A-Fa-f]{32,128}",
    r"A[KS]IA[0-9A-Z]{16}",
    r"(?:gh[pousr]_|hf_|npm_)[0-9A-Za-z]{20,255}",
    r"(?:github_pat_|glpat-|xox[abeoprs]-|[spr]k_(?:live|test)_|sk-|AIza)(?=[\w-]{0,99}\d)[\w-]{16,255}",
    r"(?=[A-Za-z]{0,127}\d)[0-9A-Za-z]{32,128}",
    r"(?<![+/.@_-])(?=[A-Za-z+/]{0,39}\d)(?=[^a-z]{0,39}[a-z])(?=[^A-Z]{0,39}[A-Z])[0-9A-Za-z+][0-9A-Za-z+/]{39}(?![+/])",
)
_PHONES = (
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)",
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    r"\+\d{1,3}[ .-]\d(?:[ .-]\d{2,4}){2,4}(?!\d)",
    # 212-555-0143, then 020 7946 0958, 06 12 34 56 78, 030 1234567 and 0612345678
    r"(?<![\d+])(?<!\d[.,-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8}|(?<!ISBN(?:-10)?:? ?)0[1-9]\d{8,9})(?!-?\d)",
)
_HEX = "[0-9A-Fa-f]{1,4}"
#: What counts as personal data besides names. Earlier kinds win where two fit.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?=(?:[A-Z ]{0,6}\d){8})(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "secret": rf"(?<![0-9A-Za-z])(?:{'|'.join(_KEYS)})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]{{0,30}}\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "phone": "|".join(_PHONES),
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY_KIND = "|".join(KINDS.values())
#: A name after its titles.
NAME = rf"(?<!\p{{L}})(?:(?:{TITLES})\.? )+(?!(?:{TITLES})(?!\p{{L}}))(\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?)"
#: So often a number tries again in its own length before it grows.
SAME_LENGTH = 8

_SMALL = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "äöüéèêëáàâåíîïóôøúûæ", "çñšžčřłśźżćńğş",
    "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
#: Letters are replaced within their row; those of no row by Latin ones.
LETTERS = (*_SMALL, *(row.upper() for row in _SMALL), "0123456789")
LATIN = "abcdefghijklmnopqrstuvwxyz"
#: Letters that make a name longer, one for each hexadecimal digit, by the script of its last letter.
MORE_LETTERS = {"IsCyrillic": "аеиоулнрстмдкбгп", "IsGreek": "αειουλνρστμδκβγπ", "L": "aeioulnrstmdkbgp"}


def kind_of(entity: str) -> Column:
    """The kind of a piece of personal data."""
    return F.coalesce(*[F.when(F.col(entity).rlike(f"^(?:{pattern})$"), kind) for kind, pattern in KINDS.items()], F.lit("name"))


def identity_of(kind: str, entity: str) -> Column:
    """What two spellings of the same thing have in common: digits, or lower case. Case counts in keys other than hexadecimal ones."""
    digits = F.regexp_replace(entity, r"[^0-9]", "")
    return F.when(F.col(kind).isin("phone", "ssn", "card"), digits).when(F.col(kind) == "iban", F.regexp_replace(entity, " ", "")).when(
        (F.col(kind) == "secret") & ~F.col(entity).rlike("^[0-9A-Fa-f]+$"), F.col(entity)
    ).otherwise(F.lower(entity))


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its checksum right."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"[^0-9]", ""), ""))
    doubled = F.transform(
        digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int"))
    )
    total = F.aggregate(doubled, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.concat(number.substr(F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _with_check_digits(iban: Column) -> Column:
    """An account number whose third and fourth characters make its checksum right."""
    rest = iban.substr(F.lit(5), F.length(iban))
    chars = F.split(F.concat(F.regexp_replace(rest, " ", ""), F.substring(iban, 1, 2), F.lit("00")), "")
    values = F.transform(chars, lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(c.cast("int")))
    left = F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.concat(F.substring(iban, 1, 2), F.lpad((F.lit(98) - left).cast("string"), 2, "0"), rest)


def surrogate_of(kind: str, entity: str, identity: str, attempt: int, key: str) -> Column:
    """The surrogate of an entity at the given attempt, in the entity's own layout."""
    seed = F.concat_ws("|", F.lit(key), F.col(kind), F.col(identity), F.lit(attempt))
    stream = F.concat(*[F.sha2(F.concat(seed, F.lit(f"|{part}")), 256) for part in range(3)])
    byte = lambda i: F.conv(stream.substr(F.pmod(i, F.lit(96)) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    head = (
        F.when(F.col(kind) == "phone", F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=\D)|0|1(?=[ .-]))", 0))
        .when(F.col(kind) == "secret", F.regexp_extract(entity, rf"^(?:{ISSUERS})", 0))
        .when(F.col(kind) == "card", F.substring(entity, 1, 1))
        .when(F.col(kind) == "iban", F.substring(entity, 1, 2))
        .otherwise("")
    )
    tail = F.when(F.col(kind) == "email", F.regexp_extract(entity, r"\.[^.]*$", 0)).otherwise("")
    middle = F.col(entity).substr(F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
    chars = F.split(middle, "")

    # Later attempts are longer, so that short ones cannot run out.
    extra = F.substring(stream, 150, attempt)
    in_front = F.when(F.col(kind) == "email", F.translate(extra, "0123456789", "ghijklmnop")).otherwise("")
    in_name = F.lit("")
    for script, letters in reversed(MORE_LETTERS.items()):
        in_name = F.when(F.col(entity).rlike(rf"\p{{{script}}}$"), F.translate(extra, "0123456789abcdef", letters)).otherwise(in_name)
    in_name = F.when(F.col(entity).rlike(r"\p{Lu}$"), F.upper(in_name)).otherwise(in_name)

    more_digits = F.translate(F.substring(stream, 150, max(0, attempt - SAME_LENGTH)), "abcdef", "012345")
    at_end = F.when(F.col(kind).isin("phone", "ssn", "card"), more_digits).otherwise("")

    hexadecimal = (F.col(kind) == "ipv6") | (F.col(kind) == "secret") & F.col(entity).rlike("^[0-9A-Fa-f]+$")
    digits = F.when(F.col(entity).rlike("[A-F]"), "0123456789ABCDEF").otherwise("0123456789abcdef")
    rows = F.create_map(*[F.lit(x) for row in LETTERS for char in row for x in (char, row)])

    def replaced(char: Column, i: Column) -> Column:
        # Counted from the end over letters and digits, so separators change nothing.
        place = F.length(F.regexp_replace(middle.substr(i + 1, F.length(middle)), r"[^\p{L}\p{N}]", ""))
        ending = (F.col(kind) == "name") & ~F.coalesce(F.get(chars, i + 1), F.lit(" ")).rlike(r"\p{L}")
        row = F.coalesce(F.try_element_at(rows, char), F.when(char.rlike(r"\p{Lu}"), LATIN.upper()).when(char.rlike(r"\p{L}"), LATIN), char)
        row = F.when(hexadecimal & (char != ":"), digits).otherwise(row)
        last = F.when(i == F.size(chars) - 1, in_name).otherwise("")
        return F.when(ending, F.concat(last, char)).otherwise(row.substr(F.pmod(byte(place), F.length(row)) + 1, F.lit(1)))

    same_layout = F.concat(head, in_front, F.array_join(F.transform(chars, replaced), ""), at_end, tail)
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (byte(i) % 254 + 1).cast("string")), ".")
    if attempt > SAME_LENGTH:  # short addresses have run out, so it gets a long one
        address = F.regexp_replace(F.concat(F.lit("fd"), F.substring(stream, 1, 30)), "(.{4})(?=.)", "$1:")
    return (
        F.when(F.col(kind) == "ip", address)
        .when(F.col(kind) == "card", _with_check_digit(same_layout))
        .when(F.col(kind) == "iban", _with_check_digits(same_layout))
        .otherwise(same_layout)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``entity``: (entity, surrogate).

    Different identities of a kind never share a surrogate, and none is a
    surrogate that was itself found in the corpus. Clashing ones try again.
    """
    known = written(entities.distinct().withColumn("kind", kind_of("entity")).withColumn("identity", identity_of("kind", "entity")), "entities")
    pending = known.groupBy("kind", "identity").agg(F.min("entity").alias("entity"))
    taken = known.select("kind", F.col("identity").alias("new")).distinct()
    result, attempt = None, 0
    while True:
        trial = pending.withColumn("surrogate", surrogate_of("kind", "entity", "identity", attempt, key))
        trial = trial.withColumn("new", identity_of("kind", "surrogate"))
        free = trial.join(taken, ["kind", "new"], "left_anti").groupBy("kind", "new").agg(F.min("identity").alias("identity"))
        free = written(free, "surrogates")
        spelled = known.join(free.select("kind", "identity"), ["kind", "identity"]).select(
            "entity", surrogate_of("kind", "entity", "identity", attempt, key).alias("surrogate")
        )
        result = spelled if result is None else result.union(spelled)
        pending = written(pending.join(free, ["kind", "identity"], "left_anti"), "clashes")
        if pending.isEmpty():
            return written(result, "assigned")
        taken, attempt = taken.union(free.select("kind", "new")), attempt + 1


def without_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, as ``doc``, and ``n_replaced``.

    All other columns stay. A null text stays null; a text without personal
    data stays as it is. Repeated rows are treated alike.
    """
    rows = with_row_numbers(docs)
    old = F.col("doc")[text_col]
    # The words of names that a title gives away, as alternatives of a pattern; letters only, so nothing needs quoting.
    words = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(old, F.lit(NAME), F.lit(1)), lambda name: F.split(name, " "))))
    named = rows.select("row", old.alias("old"), F.array_join(words, "|").alias("names"))
    with_names = F.concat(F.lit(f"{ANY_KIND}|(?<!\\p{{L}})(?:"), "names", F.lit(r")(?!\p{L})"))
    entities = F.when(F.col("names") == "", F.regexp_extract_all("old", F.lit(ANY_KIND), F.lit(0))).otherwise(
        F.regexp_extract_all("old", with_names, F.lit(0))
    )
    found = written(named.select("row", "names", entities.alias("entities")).where(F.size("entities") > 0), "found-entities")
    places = found.select("row", "names", F.posexplode("entities").alias("place", "entity"))
    surrogates = assign_surrogates(places.select("entity"), key)
    in_order = F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("surrogates")
    replaced = written(places.join(surrogates, "entity").groupBy("row", "names").agg(in_order), "replacements")
    between = F.when(F.col("names") == "", F.split(old, ANY_KIND)).otherwise(F.split(old, with_names))
    text = F.when(F.col("surrogates").isNull(), old).otherwise(
        F.array_join(F.zip_with(between, "surrogates", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    )
    # The same join at every size, so that a trial on few documents shows what many will need.
    joined = rows.join(replaced.hint("merge"), "row", "left")
    columns = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]
    return joined.select(F.struct(*columns).alias("doc"), F.greatest(F.size("surrogates"), F.lit(0)).alias("n_replaced"))


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The text of every document with surrogates for the personal data in it.

    The key comes from the setting ``spark.habitus.surrogates.secret``. Without
    one each run draws its own, and its surrogates match no other run's.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    found = without_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"), key)
    return found.select("doc.*", "n_replaced")
