"""Replacing personal data with surrogates of the same kind and format.

E-mail addresses, phone numbers, IPv4 addresses, card numbers, social security numbers, account
numbers (IBAN), passwords and access tokens, and names after a form of address are found by pattern.
Each distinct value gets one surrogate, derived from a secret key, wherever it occurs; a check over the whole
corpus makes sure that no two values share a surrogate and that none equals a value that occurs. Names keep
their gender and script, numbers their grouping. References stay connected: surnames and given names are
replaced each on their own, so 'Mr Smith' and 'Mr. John Smith' keep one surname, later mentions of a
name without a title follow it, and upper and lower case don't matter in addresses. Only DataFrame functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.session import work_path

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
SECRET = r"(?i:password|passwd|token|secret|api[_-]?key) ?[=:] ?[\"']?[A-Za-z0-9_+/-]{8,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CARD = r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
#: Numbers without a country code: an area code and two groups, or a leading 0 and at least six more digits after a separator.
NATIONAL = (r"(?<![\w/+-])(?<!\d[.,])(?:[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}|0[1-9](?:[ .-]\d{2}){4}"
            r"|0\d{1,4}[ /-]\d{6,8}|0\d{2,4}[ /-]\d{3,4}[ -]\d{3,4})(?![\w/-]|[.,]\d)")
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|" + NATIONAL
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
#: Forms of address, with the gender and script of the names after them.
TITLES = {
    ("male", "latin"): ("Mr", "Herr", "Monsieur", "Señor"),
    ("female", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"),
    ("male", "cyrillic"): ("господин",),
    ("female", "cyrillic"): ("госпожа",),
}
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Lucas", "Martin", "Oscar", "Paul"),
    ("female", "latin"): ("Alice", "Clara", "Diana", "Emma", "Helena", "Ida", "Julia", "Laura", "Maria", "Nina", "Olivia", "Sara"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Юлия"),
}
SYLLABLES = {
    "latin": ("bel", "dan", "fer", "gar", "hol", "kes", "lan", "mar", "nor", "pel", "ros", "sten", "tor", "val", "wen", "zim"),
    "cyrillic": ("бел", "вор", "гор", "дан", "жар", "зим", "кал", "лом", "мак", "нов", "пет", "род", "сам", "тим", "фом", "чер"),
}
FAMILY_ENDINGS = {"latin": "er", "cyrillic": "ов"}
#: The ending that a woman's surname has and a man's lacks.
FEMININE = "(?<=[вн])а$"
NAME = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"
#: Any of them. The conditions in front keep the matcher from trying a pattern at every letter.
ENTITY = "|".join((
    f"(?<![A-Za-z0-9])(?:{EMAIL})", f"(?=[AaPpSsTt]){SECRET}", f"(?=[0-9+(])(?:{'|'.join((CARD, ADDRESS, PHONE, SOCIAL))})",
    f"(?=[A-Z]{{2}}[0-9]){ACCOUNT}", rf"(?=[{''.join(sorted({t[0] for titles in TITLES.values() for t in titles}))}])\b{NAME}\b",
))


def _number(secret: Column, value: Column, attempt: Column, place: Column, below: int) -> Column:
    """A keyed pseudo-random number for one place of a value."""
    digest = F.sha2(F.concat_ws("\x1f", secret, value, attempt.cast("string"), place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % below


def _pick(options: tuple[str, ...] | str, number: Column) -> Column:
    return F.array(*map(F.lit, options))[number.cast("int")]


def reshaped(secret: Column, value: Column, attempt: Column, *, hexadecimal: Column | None = None) -> Column:
    """The value with each digit and Latin letter replaced by another of its kind and case."""
    letters = lambda low, high, n: F.when(F.lit(False) if hexadecimal is None else hexadecimal, _pick(low, n % 6)).otherwise(_pick(high, n))

    def replaced(char: Column, i: Column) -> Column:
        n = _number(secret, value, attempt, i, 26 * 30)
        return (F.when(char.rlike("[0-9]"), _pick("0123456789", n % 10))
                .when(char.rlike("[a-z]"), letters("abcdef", "abcdefghijklmnopqrstuvwxyz", n % 26))
                .when(char.rlike("[A-Z]"), letters("ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", n % 26)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def luhn_rest(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10: 0 for a valid card number."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda total, x: total + x) % 10


def surrogate(secret: Column, value: Column, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of a detected value other than a name; a number that fails its check digit stays."""
    after = lambda pattern: F.regexp_extract(value, pattern, 1)
    domain_end = after(r"(\.[A-Za-z]+)$")
    email = F.concat(reshaped(secret, F.regexp_replace(value, r"\.[A-Za-z]+$", ""), attempt), domain_end)
    label = after(r"^([A-Za-z_-]+ ?[=:] ?[\"']?)")
    hidden = F.substring(value, F.length(label) + 1, F.length(value))
    credential = F.concat(label, reshaped(secret, hidden, attempt, hexadecimal=hidden.rlike("^(?i)[0-9a-f]+$")))
    address = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_number(secret, value, attempt, i, 254) + 1).cast("string")), ".")
    card = reshaped(secret, value, attempt)
    digits = F.regexp_replace(card, r"\D", "")
    # the last digit isn't doubled in the sum, so it alone can make the number valid
    last = (F.substring(digits, -1, 1).cast("int") + 10 - luhn_rest(digits)) % 10
    card = F.when(luhn_rest(F.regexp_replace(value, r"\D", "")) != 0, value).otherwise(F.concat(F.expr("''"), F.regexp_replace(card, r"\d$", ""), last.cast("string")))
    country = after(r"^(\+\d{1,3}[ .-]?|0|)")
    phone = F.concat(country, reshaped(secret, F.substring(value, F.length(country) + 1, F.length(value)), attempt))
    account = F.concat(F.substring(value, 1, 2), reshaped(secret, F.substring(value, 3, 99), attempt))
    kinds = [(f"^(?:{EMAIL})$", email), (f"^(?:{SECRET})$", credential), (f"^(?:{CARD})$", card), (f"^(?:{ADDRESS})$", address), (f"^(?:{PHONE})$", phone), (f"^(?:{SOCIAL})$", reshaped(secret, value, attempt)), (f"^(?:{ACCOUNT})$", account)]
    return reduce(lambda rest, kind: F.when(value.rlike(kind[0]), kind[1]).otherwise(rest), reversed(kinds), F.lit(None).cast("string"))


def name_surrogate(secret: Column, kind: Column, name: Column, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of a surname or given name of a kind, such as 'family latin'.

    Every attempt has a syllable or a given name more, so there are enough for any number of people.
    """
    drawn = F.lit(None).cast("string")
    number = lambda place, options: _number(secret, F.concat_ws(" ", kind, name), attempt, place, len(options))
    for script, syllables in SYLLABLES.items():
        family = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: _pick(syllables, number(i, syllables))), "")
        drawn = F.when(kind == f"family {script}", F.concat(F.initcap(family), F.lit(FAMILY_ENDINGS[script]))).otherwise(drawn)
    for (gender, script), names in GIVEN_NAMES.items():
        given = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: _pick(names, number(i, names))), "-")
        drawn = F.when(kind == f"given {gender} {script}", given).otherwise(drawn)
    return drawn


def identities(value: Column) -> Column:
    """What a detected value refers to: an array of (kind, identity, written), each part with a surrogate of its own.

    A name gives its surname and, if there, the given name; ``written`` is the part as it stands in the value.
    """
    part = lambda kind, identity, written: F.struct(F.lit(kind).alias("kind"), identity.alias("identity"), written.alias("written"))
    parts = F.array(part("other", F.when(value.rlike(f"^(?:{EMAIL})$"), F.lower(value)).otherwise(value), value))
    for (gender, script), titles in TITLES.items():
        pattern = rf"^(?:{'|'.join(titles)})\.? (?:(\p{{Lu}}\p{{L}}+) )?(\p{{Lu}}\p{{L}}+)$"
        given, family = F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 2)
        stem = F.regexp_replace(family, FEMININE, "") if (gender, script) == ("female", "cyrillic") else family
        both = F.array(part(f"family {script}", F.initcap(stem), family), part(f"given {gender} {script}", F.initcap(given), given))
        parts = F.when(family != "", F.filter(both, lambda p: p["written"] != "")).otherwise(parts)
    return parts


def detected(text: Column) -> Column:
    """Array of the values found in a text. A text without a digit, sign or title that any kind needs isn't searched."""
    titles = (F.contains(text, F.lit(t)) for titles in TITLES.values() for t in titles)
    promising = reduce(Column.__or__, titles, text.rlike("[0-9@=:]"))
    return F.when(promising, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def assign_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate, parts) for distinct detected values (column ``value``).

    Values that refer to different things get different surrogates. ``parts`` holds the surrogate of each name
    in the value, as (kind, written, replacement). A surrogate that another identity has, or that is itself one, is
    drawn again. The rounds end when none is left; a round only handles those that collided before.
    """
    spark = values.sparkSession
    path = work_path(spark, "surrogates")
    # read as a value of the plan, so that the key itself doesn't show in plans and event logs
    hidden = spark.sql("SELECT secret FROM VALUES (:secret) AS keys (secret)", {"secret": secret})
    name = ["kind", "identity"]

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    parts = stored(values.select("value").distinct().select("value", F.posexplode(identities(F.col("value"))).alias("place", "part"))
                   .select("value", "place", "part.*"), "parts")
    open_names = known = stored(parts.select(name).distinct(), "identities")
    taken, attempt = None, 0
    while True:
        draw = F.when(F.col("kind") == "other", surrogate(F.col("secret"), F.col("identity"), F.lit(attempt))).otherwise(
            name_surrogate(F.col("secret"), F.col("kind"), F.col("identity"), F.lit(attempt)))
        drawn = stored(open_names.withColumn("secret", hidden.scalar()).select(*name, draw.alias("surrogate")), f"drawn-{attempt}")
        stays = drawn.where("surrogate = identity and kind = 'other'")  # not an entity after all
        fresh = drawn.exceptAll(stays).join(known.select("kind", F.col("identity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            fresh = fresh.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = stored(fresh.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")).select(*name, "surrogate").union(stays), f"won-{attempt}")
        taken = won if taken is None else taken.union(won)
        open_names = drawn.select(name).join(won, name, "left_anti")
        attempt += 1
        if open_names.isEmpty():
            break
    # capitals of an address stay where they are, and a woman's surname keeps its ending
    cased = F.array_join(F.zip_with(F.split("surrogate", ""), F.split("written", ""), lambda new, old: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new)), "")
    feminine = (F.col("kind") == "family cyrillic") & (F.length("written") > F.length("identity"))
    shown = F.when((F.col("kind") == "other") & (F.col("written") != F.col("identity")), cased).when(
        feminine, F.concat("surrogate", F.lit("а"))).otherwise(F.col("surrogate"))
    whole = parts.join(taken, name).groupBy("value").agg(F.sort_array(F.collect_list(F.struct("place", "kind", "written", shown.alias("replacement")))).alias("parts"))
    names = F.array_join(F.reverse(F.transform("parts", lambda p: p["replacement"])), " ")
    title = F.when(F.col("parts")[0]["kind"] == "other", "").otherwise(F.regexp_extract("value", r"^(\S+ )", 1))
    return whole.select("value", F.concat(title, names).alias("surrogate"), F.filter("parts", lambda p: p["kind"] != "other").alias("parts"))


def with_mentions_replaced(text: Column, people: Column) -> Column:
    """``text`` with the names of ``people`` (arrays of name parts, surname first) replaced where they stand without a title."""
    word = lambda name: F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(r"(?!\p{L})"))

    def replaced(text: Column, person: Column) -> Column:
        family, given = person[0], F.get(person, F.lit(1))
        before = F.concat(word(given["written"]), F.lit("(?= "), word(family["written"]), F.lit(")"))
        text = F.when(given.isNull(), text).otherwise(F.regexp_replace(text, before, given["replacement"]))
        return F.regexp_replace(text, word(family["written"]), family["replacement"])

    longest_first = F.reverse(F.array_sort(people, lambda a, b: F.size(a) - F.size(b)))
    return F.aggregate(longest_first, text, replaced)


def replace_personal_data(documents: DataFrame, secret: str, *, text: str = "text") -> DataFrame:
    """``documents`` with every detected value in ``text`` replaced by its surrogate.

    All columns and rows are kept, repeated rows and null texts too, and a text without a detected
    value is unchanged. Where a text names a person with a title, it is searched for the same name without one.
    Anyone with ``secret`` can repeat the mapping, so keep it safe. Only the documents that hold a value are
    joined with the surrogates.
    """
    spark = documents.sparkSession
    path = work_path(spark, "personal-data")
    name = "found_personal_data"
    while any(column.startswith(name) for column in documents.columns):
        name += "_"
    marked = documents.withColumn(name, detected(F.col(text)))
    some = F.size(name) > 0
    marked.select(F.col(name).alias("found")).where(F.size("found") > 0).distinct().write.parquet(f"{path}/found")
    lists = spark.read.parquet(f"{path}/found")
    places = lists.select("found", F.posexplode("found").alias("place", "value"))
    mapping = assign_surrogates(places.select("value"), secret)
    replaced = places.join(mapping, "value").groupBy("found").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate", "parts"))).alias("new"))
    people = F.array_distinct(F.filter(F.transform("new", lambda x: x["parts"]), lambda parts: F.size(parts) > 0))
    replaced.select(F.col("found").alias(name), F.transform("new", lambda x: x["surrogate"]).alias(f"{name}new"), people.alias(f"{name}people")).write.parquet(f"{path}/replaced")
    between, named = F.split(F.col(text), ENTITY, -1), F.col(f"{name}people")
    between = F.when(F.size(named) == 0, between).otherwise(F.transform(between, lambda rest: with_mentions_replaced(rest, named)))
    held = f"{name}between"
    pieces = F.zip_with(F.slice(held, 2, F.size(name)), f"{name}new", lambda rest, new: F.concat(new, rest))
    joined = marked.where(some).join(spark.read.parquet(f"{path}/replaced"), name).withColumn(held, between)
    rebuilt = joined.withColumn(text, F.concat(F.col(held)[0], F.array_join(pieces, "")))
    return marked.where(~some).select(documents.columns).unionByName(rebuilt.select(documents.columns))
