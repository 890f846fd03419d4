"""Replacing personal data by consistent made-up values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored

MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа")
MALE, FEMALE = (rf"(?:{'|'.join(titles)})\.?\x20" for titles in (MALE_TITLES, FEMALE_TITLES))

# What stands before a credential or a national phone number.
KEY_LABEL = r"(?i:key|token|secret)[\"']?\x20?[=:]\x20?[\"']?"
PHONE_LABEL = r"(?<!\p{L})(?i:tel|telephone|telefon|phone|fon|fax|mobile|mobil|cell|тел)\.?:?\x20?"
CARD = r"(?:\d{4}[ -]?){3}\d"
NATIONAL_PHONES = (
    r"(?<![\w+.-])(?:1[ .-])?\([2-9]\d{2}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    r"(?<![\w+.-])\(0\d{1,4}\)[ /-]?\d{3,8}(?:[ -]\d{2,4}(?!\d))?(?!\w)",
    r"(?<![\w+.-])(?:1[.-])?[2-9]\d{2}(?:-[2-9]\d{2}-|\.[2-9]\d{2}\.)\d{4}(?![\w-]|\.\d)",
    rf"(?=[(\d])(?<={PHONE_LABEL})(?!{CARD})(?:00\d{{1,3}}[ ./-]?)?\(?\d{{2,5}}\)?[ ./-]{{0,2}}\d{{2,10}}(?:(?![ -]?{CARD})[ -]\d{{2,4}}(?!\d)){{0,3}}(?!\w)",
)
GROUP = "[0-9A-Fa-f]{1,4}"

# What is replaced, in the order in which it is looked for at each place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<=(?i:password|passwd|pwd)\x20?[=:]\x20?)[^\s\"']++|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
    rf"|(?<=[=:][\x20\"']{{0,2}})(?<={KEY_LABEL})(?=[^\s\"',;]*[A-Za-z])(?=[^\s\"',;]*\d|[^\s\"',;]{{16}})[^\s\"',;]{{8,}}+",
    "hex": r"(?<![A-Za-z0-9])[0-9a-f]{32,}+(?![A-Za-z0-9])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "ipv6": rf"(?<![\w:.])(?:(?:{GROUP}:){{7}}{GROUP}|(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{{2,4}}(?::{GROUP}){{0,6}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)(?![\w:])",
    "phone": r"(?<![\w+])\+\d{1,3}(?:(?:[ .-]?\d{1,2}(?!\d)){4,5}|(?:[ .-]?\(?\d{1,5}\)?){2,3})(?!\w)|" + "|".join(NATIONAL_PHONES),
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])",
    "name": rf"(?=\p{{Lu}})(?<=(?<!\w)(?:{MALE}|{FEMALE})(?:\p{{Lu}}\p{{L}}{{1,30}}\x20)?)\p{{Lu}}\p{{L}}++",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
MARKERS = rf"[@0-9]|(?i:password|passwd|pwd)|{KEY_LABEL}|{MALE}|{FEMALE}"

# Country codes: one or two digits, or else three.
COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
LETTERS = {"[a-z]": "abcdefghijklmnopqrstuvwxyz", "[а-яё]": "абвгдежзийклмнопрстуфхцчшщъыьэюя"}

# Letters that names are made of, by script.
CONSONANTS = {"latin": "bdfgklmnprstvz", "cyrillic": "бвгдзклмнпрстф"}
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}


def entity_pattern(text: Column) -> Column:
    """What is looked for in a text: the patterns, and as whole words the names that
    follow a title anywhere in it. Ones of four letters or more also count in capitals."""
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))
    names = F.array_union(names, F.transform(F.filter(names, lambda name: F.length(name) > 3), F.upper))
    known = lambda names: F.when(F.size(names) > 0, F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY)
    return F.transform(F.array(names), known)[0]


def national_digits(phone: Column) -> Column:
    """The digits of a phone number without country code and trunk prefix."""
    digits = F.regexp_replace(phone, r"\D", "")
    short = (
        F.when(phone.startswith("+"), F.regexp_replace(digits, f"^{COUNTRY_CODE}0?", ""))
        .when(phone.startswith("00"), F.regexp_replace(digits, f"^00{COUNTRY_CODE}0?", ""))
        .otherwise(F.regexp_replace(digits, r"^(?:0|1(?=\d{10}$))", ""))
    )
    return F.when(short == "", digits).otherwise(short)


def mentions(text: Column) -> Column:
    """The entities of a text in their order: ``at, mention, kind, entity``.

    ``entity`` is the same for all ways to write one: digits alone for phone and
    card numbers (without a phone's country code), lower case otherwise. A name
    before another is a given name of its title's gender; later mentions without
    a title are the same person's.
    """
    pattern = entity_pattern(text)
    between, found = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))
    is_name = lambda value: value.rlike(r"^\p{L}+$")
    titled = lambda before: F.coalesce(before.rlike(rf"(?:{MALE}|{FEMALE})$"), F.lit(False))

    def describe(parts: Column) -> Column:
        def one(value: Column, at: Column) -> Column:
            given = is_name(value) & (F.get(parts["between"], at + 1) == " ") & F.coalesce(is_name(F.get(parts["found"], at + 1)), F.lit(False))
            title = F.get(parts["between"], at)
            kind = (
                F.when(value.contains("@") & value.rlike(rf"^(?:{PATTERNS['email']})$"), "email")
                .when(F.rlike(title, F.lit(r"(?i)(?:password|passwd|pwd)\x20?[=:]\x20?$")) | value.startswith("AKIA"), "secret")
                .when(value.rlike(rf"^(?:{PATTERNS['hex']})$"), "hex")
                .when(value.rlike(rf"^(?:{PATTERNS['ipv6']})$"), "ipv6")
                .when(title.rlike(rf"{KEY_LABEL}$") & value.rlike("[A-Za-z]"), "secret")
                .when(value.rlike(r"^(?:\+|\(|1[ .-]\(|00)"), "phone")
                .when(value.rlike(rf"^(?:{PATTERNS['ip']})$"), "ip")
                .when(value.rlike(r"^[0-9]"), F.when(F.length(F.regexp_replace(value, r"\D", "")) < 13, "phone").otherwise("card"))
                .when(given & title.rlike(rf"{MALE}$"), "male")
                .when(given & title.rlike(rf"{FEMALE}$"), "female")
                .when(titled(title) | ((title == " ") & titled(F.get(parts["between"], at - 1))), "surname")
                .otherwise("name")
            )
            return F.struct(at.alias("at"), value.alias("mention"), kind.alias("kind"))

        return F.transform(parts["found"], one)

    def identify(all_mentions: Column) -> Column:
        def one(m: Column) -> Column:
            first = F.filter(all_mentions, lambda other: (F.lower(other["mention"]) == F.lower(m["mention"])) & other["kind"].isin("male", "female", "surname"))
            kind = F.when(m["kind"] == "name", F.coalesce(F.get(first, F.lit(0))["kind"], F.lit("surname"))).otherwise(m["kind"])
            entity = (
                F.when(m["kind"] == "phone", national_digits(m["mention"]))
                .when(m["kind"] == "card", F.regexp_replace(m["mention"], r"\D", ""))
                .when(m["kind"] == "secret", m["mention"])
                .otherwise(F.lower(m["mention"]))
            )
            return F.struct(m["at"].alias("at"), m["mention"].alias("mention"), kind.alias("kind"), entity.alias("entity"))

        return F.transform(all_mentions, one)

    described = F.transform(F.array(F.struct(between.alias("between"), found.alias("found"))), describe)
    return F.transform(described, identify)[0]


def _byte(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, 2 * F.pmod(at, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(number, F.lit(len(letters))) + 1, F.lit(1))


def _like(value: Column, digest: Column, kept: Column, added: int, lower: str = LETTERS["[a-z]"], others: bool = False) -> Column:
    """``value`` with every letter and digit after the first ``kept`` characters redrawn
    in its kind, and ``added`` digits. With ``others``, all other characters become letters."""

    def draw(char: Column, at: Column) -> Column:
        number = _byte(digest, at)
        drawn = F.when(at < kept, char).when(char.rlike("[0-9]"), _pick("0123456789", number)).when(char.rlike("[a-z]"), _pick(lower, number))
        drawn = drawn.when(char.rlike("[A-Z]"), _pick(LETTERS["[a-z]"].upper(), number))
        if others:
            drawn = drawn.when(F.lower(char).rlike("[а-яё]"), _pick(LETTERS["[а-яё]"], number)).otherwise(_pick(lower, number))
        return drawn if others else drawn.otherwise(char)

    return F.array_join(F.transform(F.split(F.concat(value, F.lit("0" * added)), ""), draw), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit is the Luhn check of the others."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    digits = F.transform(F.split(F.reverse(body), ""), lambda digit, at: digit.cast("int") * F.when(at % 2 == 0, 2).otherwise(1))
    total = F.aggregate(digits, F.lit(0), lambda total, digit: total + F.when(digit > 9, digit - 9).otherwise(digit))
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _name(entity: Column, kind: Column, digest: Column, attempt: int) -> Column:
    """A name in the entity's script, ending by gender; later attempts are longer."""

    def spell(script: str) -> Column:
        length = F.greatest(F.lit(4), F.least(F.length(entity), F.lit(10))) + attempt
        letters = F.transform(F.sequence(F.lit(0), length - 1), lambda at: F.when(at % 2 == 0, _pick(CONSONANTS[script], _byte(digest, at))).otherwise(_pick(VOWELS[script], _byte(digest, at))))
        ending = F.when(kind == "male", {"latin": "n", "cyrillic": "н"}[script]).when(kind == "female", {"latin": "na", "cyrillic": "на"}[script]).otherwise("")
        return F.concat(F.array_join(letters, ""), ending)

    return F.when(entity.rlike(r"\p{IsCyrillic}"), spell("cyrillic")).otherwise(spell("latin"))


def draw(kind: Column, entity: Column, attempt: int, key: str) -> Column:
    """The surrogate of an entity: a function of the key, the entity and the attempt.

    Every third attempt adds a digit, so that short values never run out.
    """
    digest, added = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(str(attempt))), 512), attempt // 3
    domain = F.sha2(F.concat_ws("\n", F.lit(key), F.substring_index(entity, "@", -1)), 256)
    octets = F.concat_ws(".", F.pmod(_byte(digest, F.lit(0)), F.lit(223)) + 1, *[_byte(digest, F.lit(k)) for k in (1, 2, 3)])
    return (
        F.when(kind == "email", F.concat(_like(F.substring_index(entity, "@", 1), digest, F.lit(0), added), F.lit("@"), F.substring(domain, 1, 10), F.lit(".example")))
        .when((kind == "ip") & F.lit(added < 3), octets)
        .when(kind.isin("ip", "ipv6"), F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(digest, 4 * k + 1, 4)) for k in range(6)]))
        .when(kind == "phone", _like(entity, digest, F.lit(1), added))
        .when(kind == "card", _with_check_digit(_like(entity, digest, F.lit(1), added)))
        .when(kind == "hex", _like(entity, digest, F.lit(0), added, "abcdef"))
        .when(kind == "secret", _like(entity, digest, F.when(entity.startswith("AKIA"), 4).otherwise(0), added, others=True))
        .otherwise(_name(entity, kind, digest, attempt))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate``: a different surrogate for every distinct entity.

    A draw that another entity has, or that itself occurs in the corpus, is drawn
    anew until none is left. ``entities`` has the columns ``kind, entity``.
    """
    entities = stored(entities.distinct())
    pending, fixed, attempt = entities, None, 0
    while not pending.isEmpty():
        drawn = stored(pending.select("kind", "entity", draw(F.col("kind"), F.col("entity"), attempt, key).alias("surrogate")))
        used = entities.select("kind", F.col("entity").alias("surrogate"))
        if fixed is not None:
            used = used.union(fixed.select("kind", "surrogate"))
        winners = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(used, ["kind", "surrogate"], "left_anti").select("kind", "entity", "surrogate")
        winners = stored(winners)
        fixed = winners if fixed is None else fixed.union(winners)
        pending = stored(pending.join(winners, ["kind", "entity"], "left_anti"))
        attempt += 1
    return fixed if fixed is not None else entities.select("kind", "entity", F.col("entity").alias("surrogate"))


def _written_like(mention: Column, kind: Column, entity: Column, surrogate: Column) -> Column:
    """A surrogate in the way its mention is written: country code, separators, capitals."""
    digits = lambda text: F.length(F.regexp_replace(text, r"\D", ""))
    place = lambda at: digits(F.substring(mention, F.lit(1), at + 1)) - digits(mention) + F.length(entity)
    redrawn = lambda char, at: F.when(char.rlike("[0-9]") & (place(at) > 0), F.substring(surrogate, place(at), F.lit(1))).otherwise(char)
    spaced = F.concat(F.array_join(F.transform(F.split(mention, ""), redrawn), ""), F.substring(surrogate, F.length(entity) + 1, F.length(surrogate)))
    named = F.when((F.upper(mention) == mention) & (F.length(mention) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin("phone", "card"), spaced).when(kind.isin("male", "female", "surname"), named).otherwise(surrogate)


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """The documents with e-mail and IP addresses, phone and card numbers,
    credentials and names replaced, and ``n_replaced``.

    Needs ``doc_id`` (unique) and ``text``; other columns stay. A name is found by
    a title before it, and then replaced throughout the document. An entity has
    the same surrogate everywhere, and no two share one. Whoever lacks ``key``
    cannot derive them. Null texts stay null.
    """
    marked = documents.where(F.col("text").rlike(MARKERS))
    found = stored(marked.select("doc_id", F.inline(mentions(F.col("text")))))
    known = assign_surrogates(found.select("kind", "entity"), key)
    written = found.join(known, ["kind", "entity"]).select("doc_id", "at", _written_like(*map(F.col, ("mention", "kind", "entity", "surrogate"))).alias("value"))
    written = written.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("_values"))
    between = F.split("text", entity_pattern(F.col("text")))
    mixed = F.transform(F.array(between), lambda parts: F.array_join(F.transform(parts, lambda part, at: F.concat(part, F.coalesce(F.get("_values", at)["value"], F.lit("")))), ""))[0]
    text = F.when(F.col("_values").isNull(), F.col("text")).otherwise(mixed)
    columns = [text.alias("text") if name == "text" else F.col(f"`{name}`") for name in documents.columns if name != "n_replaced"]
    return documents.join(written, "doc_id", "left").select(*columns, F.coalesce(F.size("_values"), F.lit(0)).alias("n_replaced"))
