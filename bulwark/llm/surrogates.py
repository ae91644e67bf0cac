"""Replacing personal data by surrogates of the same kind, with SQL functions only.

Every entity (an email address, an IP address, a telephone, card or other
number by its digits, a first name, a surname) has one surrogate in the whole
corpus, drawn by a keyed hash.  So mentions of one person stay alike, however
they are written, and surrogates keep the mention's script and punctuation,
a first name's gender, a telephone number's country code and the validity of a
card number's check digit.  Two entities never share a surrogate and no
surrogate is an entity of the corpus: where a draw collides, it is repeated.

A title shows where a name stands.  Once a text has named someone so, the same
words are that name wherever else they stand in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.session import new_run_dir
from bulwark.sources.stores import materialize, read_store, remove_own_folder

# Scripts written without spaces: their letters are part of an address only among themselves.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LOCAL = rf"[\p{{L}}\p{{M}}\p{{N}}_.%+\-&&[^{UNSPACED}]]"
LABEL = r"[\p{L}\p{M}\p{N}_-]+"
EMAIL = (rf"(?:(?<!{LOCAL}){LOCAL}++|(?<![{UNSPACED}])[{UNSPACED}]++)"
         rf"@{LABEL}(?:\.{LABEL})*\.(?:xn--[A-Za-z0-9-]+|[A-Za-z]{{2,}}|[\p{{L}}\p{{M}}]{{2,}})")
IP = r"(?<![\w.])(?<![Vv]ersion )(?<![Rr]elease )\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)"

# Telephone numbers: by their count of digits after + or a leading 0, else also by how the digits are grouped.
SIGN = r"[ ./\u00a0\u202f\u2010-\u2013-]"
GAP = rf"[()]?{SIGN}{{0,3}}[()]?"
END = r"(?!(?!x\d)\w|[.-]\d)"
DATE = r"\d{1,2}[./-]\d{1,2}[./-](?:19|20)\d\d(?!\d)"
ROUND = r"\d{1,3}(?:[ .\u00a0\u202f]000)+(?!\d)"
PHONE = "(?=[+(\\d])(?<!\\w)(?:" + "|".join((
    rf"\+(?!{ROUND})\(?\d(?:{GAP}\d){{6,14}}{END}",
    r"(?<!\d[.,])(?<!\w-)(?:" + "|".join((
        rf"00{SIGN}?[1-9](?:{GAP}\d){{8,13}}",
        rf"(?!{DATE})\(?0\)?{SIGN}?[1-9](?:{GAP}\d){{7,10}}",
        rf"(?:1{SIGN}?)?(?:\(\d{{3}}\){SIGN}?|\d{{3}}{SIGN})\d{{3}}{SIGN}?\d{{4}}",
        rf"[78]{SIGN}?\(?\d{{3}}\)?{SIGN}?\d{{3}}{SIGN}?\d\d{SIGN}?\d\d",
        r"1?[2-9]\d{9}",
        rf"[6-9]\d(?:\d(?:[ -](?!000)\d{{3}}){{2}}|\d(?:{SIGN}\d\d){{3}}|{SIGN}\d{{3}}(?:{SIGN}\d\d){{2}})",
    )) + f"){END}",
    r"\+?\d{1,3}[ .-]\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)",
)) + ")"
NUMBER = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\w-])"
# International calling codes: of one digit, of two, all others of three; 0 and 00 come before national and foreign numbers.
CALLING_CODE = r"^0*(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

MALE = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "г-жа")
NEUTRAL = ("Mx", "Dr", "Prof", "Professor")
TITLES = MALE + FEMALE + NEUTRAL
# Capitalised words that follow a name without being part of it.
CALENDAR = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "January", "February", "March",
            "April", "May", "June", "July", "August", "September", "October", "November", "December")
WORD = r"\p{L}[\p{L}\p{M}-]+"
CAPITALISED = rf"(?!(?:{'|'.join(CALENDAR)})(?!\w))(?=\p{{Lu}}){WORD}"
INITIALS = r"(?:\p{Lu}\. ?)*"
NAME = rf"(?<!\w)(?:{'|'.join(TITLES)})\.? {INITIALS}{CAPITALISED}(?: {INITIALS}{CAPITALISED})?"
LETTER = r"[\p{L}\p{M}\p{N}_]"
PERSONAL = "|".join((EMAIL, IP, NUMBER, PHONE, NAME))

# First names (male, female, either) and surnames, in Latin and in Cyrillic letters.
NAMES = {
    "m": (("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo"),
          ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Марк", "Олег", "Пётр")),
    "f": (("Anna", "Berta", "Clara", "Diana", "Emma", "Frida", "Greta", "Helena", "Ida", "Julia", "Karla", "Laura"),
          ("Анна", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Инна", "Ксения", "Лидия", "Мария", "Нина", "Ольга")),
    "n": (("Alex", "Andrea", "Chris", "Dominique", "Jo", "Kim", "Luca", "Nicola", "Robin", "Sam", "Sandy", "Toni"),
          ("Валя", "Вася", "Женя", "Кира", "Лера", "Миша", "Паша", "Саша", "Слава", "Тоня", "Шура", "Юля")),
    "s": (("Abel", "Berg", "Costa", "Dorn", "Engel", "Frost", "Grant", "Holm", "Jansen", "Keller", "Lund", "Marin"),
          ("Авдеенко", "Бондаренко", "Власенко", "Гриценко", "Демченко", "Ермоленко", "Зинченко", "Иваненко",
           "Кириленко", "Лысенко", "Марченко", "Назаренко")),
}


def names_in(mention: Column) -> Column:
    """The words of a name, without title and initials."""
    return F.regexp_extract_all(F.regexp_replace(mention, r"^\S+ ", ""), F.lit(WORD), 0)


def known_names(text: Column) -> Column:
    """The names after titles in a text: a map from each word in lower case to its kind.

    A word that is a first name in one place and a surname in another counts as the first name.
    """
    titled = F.when(reduce(Column.__or__, map(text.contains, TITLES)), F.regexp_extract_all(text, F.lit(NAME), 0))
    title = {kind: rf"^(?:{'|'.join(titles)})\.? " for kind, titles in (("f", FEMALE), ("m", MALE), ("n", NEUTRAL))}

    def first_names(pattern: str) -> Column:
        full = F.filter(titled, lambda m: m.rlike(pattern) & (F.size(names_in(m)) > 1))
        return F.transform(full, lambda m: F.lower(F.get(names_in(m), F.lit(0))))

    left, parts = F.transform(F.flatten(F.transform(titled, names_in)), F.lower), []
    groups = {kind: first_names(pattern) for kind, pattern in title.items()}
    groups["s"] = left
    seen = F.array().cast("array<string>")
    for kind, words in groups.items():
        parts.append(F.transform(F.array_except(words, seen), lambda w, kind=kind: F.struct(w.alias("word"), F.lit(kind).alias("kind"))))
        seen = F.concat(seen, words)
    return F.map_from_entries(F.concat(*parts))


def personal(text: Column, known: Column) -> Column:
    """The pattern of all personal data in a text whose names are ``known``."""
    written = F.filter(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAME), 0), names_in)), lambda w: F.length(w) > 1)
    forms = F.sort_array(F.array_distinct(F.concat(written, F.transform(written, F.upper))), asc=False)
    again = F.concat(F.lit(f"{PERSONAL}|(?<!{LETTER})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{LETTER})"))
    return F.when(F.size(known) > 0, again).otherwise(PERSONAL)


def mentions(text: Column, known: Column, pattern: Column) -> Column:
    """All mentions of personal data, in order; texts without a digit, @ or name are not searched."""
    likely = text.rlike("[0-9@]") | (F.size(known) > 0)
    return F.when(likely, F.regexp_extract_all(text, pattern, 0)).otherwise(F.array().cast("array<string>"))


def entities(mention: Column, known: Column) -> Column:
    """The entities that a mention names: its kind, a colon and its normal form."""
    return (F.when(mention.contains("@"), F.array(F.concat(F.lit("email:"), F.lower(mention))))
            .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.array(F.concat(F.lit("ip:"), mention)))
            .when(mention.rlike(r"^[+(\d]"), F.array(F.concat(F.lit("digits:"), F.regexp_replace(mention, r"\D", ""))))
            .otherwise(F.transform(names_in(mention), lambda w: F.concat(
                F.coalesce(F.try_element_at(known, F.lower(w)), F.lit("s")), F.lit(":"), F.lower(w)))))


def check_sum(digits: Column) -> Column:
    """The sum by which card numbers are checked: every second digit from the right counts double, less 9 if over 9."""
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place))


def draw(entity: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity at the given attempt, in normal form but for a name's capitals."""
    kind = F.substring_index(entity, ":", 1)
    own = F.substring(entity, F.length(kind) + F.lit(2), F.length(entity))
    seed = F.sha2(F.concat(F.lit(f"{key}|{attempt}|"), entity), 256)

    def number(at: int, below: int) -> Column:
        return F.pmod(F.conv(F.substring(seed, at, 6), 16, 10).cast("long"), F.lit(below)).cast("int")

    def name(group: str) -> Column:
        latin, cyrillic = (F.array(*map(F.lit, names)) for names in NAMES[group])
        part = [F.when(own.rlike(r"\p{IsCyrillic}"), F.get(cyrillic, number(1 + 6 * i, 12))).otherwise(
            F.get(latin, number(1 + 6 * i, 12))) for i in range(min(10, 1 + attempt // 2))]
        return F.concat_ws("-", *part)

    letters = F.translate(seed, "0123456789", "ghjkmnpqrs")
    local = F.when(F.substring_index(own, "@", 1).rlike(r"\d"), seed).otherwise(letters)
    width = F.greatest(F.length(F.substring_index(own, "@", 1)), F.lit(8 + attempt))
    domain = F.get(F.array(*map(F.lit, ("com", "net", "org"))), number(50, 3))
    digits = F.translate(F.concat(seed, F.sha2(seed, 256)), "abcdef", "012345")
    card = F.concat(F.substring(own, 1, 1), F.substring(digits, F.lit(1), F.length(own) - 2))
    check = F.pmod(-check_sum(F.concat(card, F.lit("0"))), F.lit(10)).cast("string")
    code = F.regexp_extract(own, CALLING_CODE, 0)
    return (F.when(kind == "email", F.concat(F.substring(local, F.lit(1), width), F.lit("@example."), domain))
            .when(kind == "ip", F.concat_ws(".", *(number(1 + 6 * i, 254) + 1 for i in range(4))))
            .when((kind == "digits") & F.length(own).between(13, 19) & (check_sum(own) % 10 == 0), F.concat(card, check))
            .when((kind == "digits") & F.length(own).between(10, 15), F.concat(code, F.substring(digits, F.lit(1), F.length(own) - F.length(code))))
            .when(kind == "digits", F.substring(digits, F.lit(1), F.length(own)))
            .when(kind == "m", name("m")).when(kind == "f", name("f")).when(kind == "n", name("n")).otherwise(name("s")))


def interleave(between: Column, filled: Column) -> Column:
    """``between[0] filled[0] between[1] ...`` as one text."""
    return F.array_join(F.zip_with(between, filled, lambda text, value: F.concat(
        F.coalesce(text, F.lit("")), F.coalesce(value, F.lit("")))), "")


def rewrite(mention: Column, chosen: Column) -> Column:
    """The mention with the surrogates ``chosen`` for its entities, in its own punctuation and capitals."""
    first = F.get(chosen, F.lit(0))
    title = F.regexp_extract(mention, r"^\S+ ", 0)
    name = F.substring(mention, F.length(title) + 1, F.length(mention))
    alike = F.zip_with(names_in(mention), chosen, lambda word, new: F.when(word == F.upper(word), F.upper(new)).otherwise(new))
    return (F.when(mention.contains("@") | mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), first)
            .when(mention.rlike(r"^[+(\d]"), interleave(F.split(mention, r"\d", -1), F.split(first, "", -1)))
            .otherwise(F.concat(title, interleave(F.split(name, WORD, -1), alike))))


def redrawn(found: DataFrame, key: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``entity`` and ``surrogate`` of those entities whose first draw collides.

    A surrogate goes to the smallest entity that draws it, unless it is an
    entity of the corpus itself; all others draw again.  ``store`` writes a
    table and reads it back.
    """
    kind = F.substring_index("entity", ":", 1)
    taken = found.select(F.lower("entity").alias("drawn"))
    left, settled, attempt = found, [], 0
    while True:
        draws = store(left.withColumn("surrogate", draw(F.col("entity"), key, attempt))
                      .withColumn("drawn", F.lower(F.concat(kind, F.lit(":"), "surrogate"))))
        free = draws.join(taken, "drawn", "left_anti").groupBy("drawn").agg(F.min("entity").alias("entity"))
        won = store(draws.join(free, ["drawn", "entity"]))
        left = store(draws.join(won, "entity", "left_anti").select("entity"))
        if attempt:
            settled.append(won.select("entity", "surrogate"))
        if left.isEmpty():
            return reduce(DataFrame.union, settled, draws.select("entity", "surrogate").limit(0))
        taken, attempt = taken.union(won.select("drawn")), attempt + 1


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Rewrite ``text_col`` with surrogates for all personal data; all other columns stay.

    ``key`` is secret: who knows it can link entities and surrogates.  Null
    and empty texts, and texts without personal data, stay as they are.  Ids
    may be null or repeated, and columns may have any names.  What is found is
    stored while surrogates are drawn and then deleted; only hashes under the
    key stay, of entities whose first draw collided.
    """
    folder, numbers = new_run_dir(spark, "entities"), count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return read_store(spark, path, df.schema)

    def hashed(entity: Column) -> Column:
        return F.sha2(F.concat(F.lit(f"{key}|"), entity), 256)

    own = F.col("own")
    text = own.getField(text_col)
    searched = (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"))
                .withColumn("row", F.coalesce(own.getField(id_col).cast("string"), F.md5(text)))
                .withColumn("known", known_names(text)).withColumn("pattern", personal(text, F.col("known")))
                .withColumn("found", mentions(text, F.col("known"), F.col("pattern"))))
    named = store(searched.select("row", F.explode(F.flatten(F.transform(
        "found", lambda m: entities(m, F.col("known"))))).alias("entity")).distinct())
    again = store(redrawn(named.select("entity").distinct(), key, store))
    special = materialize(spark, named.join(again, "entity").groupBy("row").agg(F.map_from_entries(
        F.collect_list(F.struct(hashed(F.col("entity")), "surrogate"))).alias("special")), "redrawn-by-text")
    remove_own_folder(spark, folder)

    def surrogate(entity: Column) -> Column:
        redrawn_here = F.when(F.col("special").isNotNull(), F.try_element_at("special", hashed(entity)))
        return F.coalesce(redrawn_here, draw(entity, key, 0))

    replaced = F.transform("found", lambda m: rewrite(m, F.transform(entities(m, F.col("known")), surrogate)))
    changed = F.when(F.size("found") > 0, interleave(F.split(text, F.col("pattern"), -1), replaced)).otherwise(text)
    return searched.join(special, "row", "left").select(
        *((changed if c == text_col else own.getField(c)).alias(c) for c in docs.columns))
