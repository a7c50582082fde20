"""Replace personal data by keyed surrogates of the same kind and format.

Found are e-mail addresses, phone numbers, IP addresses, bank accounts (IBAN),
card numbers (by their check digit), social security numbers, access keys, secret
tokens, and names.  A name is known by a form of address or title before it, and
then replaced everywhere in that document; other names stay.

A surrogate comes from a keyed hash of what it replaces, apart from how that is
written: one phone number with and without its country code, or one address in
capitals, has one surrogate, put into the format of each place.  Digits stay
digits, letters stay letters, names keep gender and script.  Each word of a name
has a surrogate of its own, so full and family name still go together.  So one
person or number reads the same everywhere (coreference), and nobody without the
key can go back.

Two entities must not get the same surrogate, nor one that is an entity itself.
All surrogates are checked against each other and against all entities of the
corpus; of those that clash, all but one are drawn again until none does.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, stored

MEN = r"Mr\.?|MR\.?|Herr|HERR|Monsieur|M\.|Señor|Sr\.|Господин"
WOMEN = r"Mrs\.?|MRS\.?|Ms\.?|MS\.|Miss|Frau|FRAU|Madame|Mme|Señora|Sra\.|Госпожа"
#: Titles of people of any gender.
TITLES = r"(?:Prof\.|PROF\.) (?:Dr\.|DR\.)|Prof\.|PROF\.|Dr\.|DR\."
#: In order of preference where two could begin at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access key": r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|A[KS]IA[A-Z0-9]{16}|sk-[A-Za-z0-9_-]{20,}"
                  r"|xox[a-z]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9_-])",
    "secret": r"\b(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    # Whole, or shortened behind two groups or more, as "a::b" may be source code.
    "ip6": r"\b(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:(?:[0-9A-Fa-f]{1,4}:){2,6}|fe80:)(?::[0-9A-Fa-f]{1,4}){0,4}:)[0-9A-Fa-f]{1,4}\b(?!:)",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z]{4}(?: ?\d{4}){2,4}|(?: ?\d{4}){3,6})(?: ?\d{1,3})?\b",
    "phone": r"(?:\+\d{1,3}[ -]?)?\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}\b|\+\d{1,3}(?:[ -]?\d{2,4}){2,4}\b",
    "number": r"\b\d(?:[ -]?\d){12,18}\b|\b\d{3}-\d{2}-\d{4}\b",
    # National formats: three groups, or a leading zero and 9 to 12 digits that don't begin with a date.
    "local phone": r"\b[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}\b"
                   r"|(?<!\d[.,])\b(?!\d{1,2}[./-]\d{1,2}[./-]\d{4}\b)0[1-9](?:[ /.-]?\d){7,10}\b",
}
#: None of them begins within a word, which spares most places in a text all further tests.
ANY = r"(?:(?<![A-Za-z0-9])|(?=[+(]))(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
#: Texts without any of these hold none of the above, and are spared the full pattern.
HINT = (r"@|\d[ .-]?\d[ .-]?\d|[0-9A-Fa-f]{16}|\.\d+\.\d|[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:"
        r"|\b(?:gh[opsur]_|github_pat_|A[KS]IA|sk-|xox[a-z]-|AIza)")
_NAME_WORD = r"\p{Lu}(?:\p{Ll}+|['’]\p{Lu}\p{Ll}+)(?:-?\p{Lu}\p{Ll}+)*"
_CAPITALS = r"\p{Lu}{2,}(?:[-'’]\p{Lu}{2,})*(?!\p{L})"
#: A form of address and the name behind it.  In text all in capitals, a second word with a third behind it is no name.
_BEFORE = rf"(?:(?:{MEN}|{WOMEN})(?: (?:{TITLES}))?|{TITLES}) "
ADDRESSED = rf"(?<!\p{{L}}){_BEFORE}(?:{_NAME_WORD}(?: {_NAME_WORD})?|{_CAPITALS}(?: {_CAPITALS}(?! \p{{Lu}}{{2}}))?)"
#: What a phone number keeps: country code, opening bracket and the zero of national calls.
_PHONE_START = r"^(?:\+1(?=\d{10}$)|\+\d{1,3}(?=[ (-]))?[ -]?\(?0?"
#: Setting with the secret key for surrogates.
KEY_SETTING = "spark.wardspark.surrogateKey"
_RANDOM_KEY = secrets.token_hex(32)

GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "Diego", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Marco", "Noel"),
    ("f", "latin"): ("Ada", "Bella", "Clara", "Dora", "Elena", "Flora", "Hanna", "Ines", "Julia", "Laura", "Maria", "Nora"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел"),
    ("f", "cyrillic"): ("Алина", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Ксения", "Лидия", "Мария", "Нина", "Ольга"),
}
SYLLABLES = {
    "latin": ("bar", "del", "fen", "gor", "hal", "kin", "lor", "mar", "nel", "por", "ras", "sen", "tol", "var", "wen", "zan"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зар", "кир", "лан", "мар", "нел", "пор", "рас", "сел", "тол", "фер", "хал", "шен"),
}


def surrogate_key(spark: SparkSession) -> str:
    """The key in the setting ``KEY_SETTING``; without one, a random key that lasts as long as this process."""
    return spark.conf.get(KEY_SETTING, None) or _RANDOM_KEY


def name_words(addressed: Column) -> Column:
    """Each word of the names behind forms of address, also in capitals: entity, kind (given or family) and gender (null if open)."""
    def words(a: Column) -> Column:
        own = F.split(F.regexp_replace(a, f"^{_BEFORE}", ""), " ")
        gender = F.when(a.rlike(f"^(?:{WOMEN}) "), "f").when(a.rlike(f"^(?:{MEN}) "), "m")
        return F.flatten(F.transform(own, lambda w, i: F.transform(
            F.array_distinct(F.array(w, F.upper(w), F.when(w == F.upper(w), F.initcap(w)).otherwise(w))), lambda form: F.struct(
                form.alias("entity"), F.when(i == F.size(own) - 1, "family").otherwise("given").alias("kind"), gender.alias("gender")))))

    return F.flatten(F.transform(addressed, words))


def with_names(names: Column) -> Column:
    """The pattern of all entities in a text where ``names`` are words of names; neighbouring ones are one entity."""
    # In descending order a double name comes before its first part.
    either = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|"), F.lit(r")(?![\p{L}\d])"))
    return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\d])"), either, F.lit("(?: "), either, F.lit(")*"))) \
        .otherwise(ANY)


def entity_kind(entity: Column) -> Column:
    """Which pattern ``entity`` fits; null for names, and for long numbers without the check digit of a card."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    real = {"number": (F.length(digits) == 9) | F.call_function("luhn_check", digits)}
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$") & real.get(k, F.lit(True)), k.removeprefix("local "))
                        for k, p in PATTERNS.items()])


def _kept_start(kind: Column, entity: Column) -> Column:
    return F.when(kind == "phone", F.regexp_extract(entity, _PHONE_START, 0)).when(kind == "iban", F.substring(entity, 1, 2)).otherwise("")


def _behind(start: Column, entity: Column) -> Column:
    return F.substring(entity, F.length(start) + 1, F.length(entity))


def plain(kind: Column, entity: Column) -> Column:
    """``entity`` apart from how it is written: surrogates are drawn for this."""
    bare = F.lower(F.regexp_replace(_behind(_kept_start(kind, entity), entity), "[^0-9A-Za-z]", ""))
    return F.when(kind.isin("phone", "number", "iban"), bare).when(kind == "access key", entity).otherwise(F.lower(entity))


def in_format(kind: Column, entity: Column, surrogate: Column) -> Column:
    """``surrogate`` written the way ``entity`` is."""
    start = _kept_start(kind, entity)
    form = _behind(start, entity)

    def used(end: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(form, F.lit(1), end), "[^0-9A-Za-z]", ""))

    filled = F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike("[0-9A-Za-z]"), F.substring(surrogate, used(i + 1), F.lit(1))).otherwise(c)), "")
    number = F.concat(start, filled, F.substring(surrogate, used(F.length(form)) + 1, F.length(surrogate)))
    capitals = (entity == F.upper(entity)) & (entity != F.lower(entity))
    email = F.when(F.substring_index(entity, "@", 1).rlike("[a-z]") | ~capitals, surrogate).otherwise(F.upper(surrogate))
    return F.when(kind.isin("phone", "number"), number).when(kind == "iban", F.upper(number)).when(kind == "email", email) \
        .when(kind.isin("access key", "ip"), surrogate).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def _digits(stream: Column, at: Column | int, n: int) -> Column:
    """``n`` hexadecimal digits of ``stream`` from place ``at`` as a number."""
    return F.conv(F.substring(stream, at if isinstance(at, Column) else F.lit(at), F.lit(n)), 16, 10).cast("long")


def _same_format(entity: Column, stream: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``entity`` with each letter and digit replaced by one of its kind, the rest kept.

    ``stream`` is read again from its start beyond its 64 pairs; longer entities still depend on all their characters.
    """
    def one(c: Column, i: Column) -> Column:
        draw = _digits(stream, (i % 64) * 2 + 1, 2)
        letter = F.substring(F.lit(letters), (draw % len(letters) + 1).cast("int"), F.lit(1))
        return F.when(c.rlike("[0-9]"), (draw % 10).cast("string")).when(c.rlike("[a-z]"), letter) \
            .when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), one), "")


def surrogate(kind: Column, entity: Column, gender: Column, attempt: Column, key: str) -> Column:
    """Keyed replacement of the ``plain`` form ``entity``; another for each ``attempt``."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 512)
    user = F.substring_index(entity, "@", 1)
    # Later attempts use more characters, so there is always room for another address or number.
    more = F.sha2(stream, 256)
    letters = F.transform(F.sequence(F.lit(1), F.least(attempt, F.lit(30))), lambda i: F.substring(
        F.lit("abcdefghijklmnopqrstuvwxyz"), (_digits(more, 2 * i, 2) % 26 + 1).cast("int"), F.lit(1)))
    longer = F.when(attempt > 0, F.array_join(letters, "")).otherwise("")
    # Numbers keep their length as long as most of their format is free.
    digits = F.when(attempt > 8, F.substring(F.translate(more, "abcdef", "012345"), F.lit(1), F.least(attempt - 8, F.lit(30)))).otherwise("")
    email = F.concat(_same_format(user, stream), longer, F.lit("@example."),
                     F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), (_digits(stream, 120, 2) % 3 + 1).cast("int")))
    ip = F.concat_ws(".", *[(_digits(stream, 1 + 4 * k, 4) % 254 + 1).cast("string") for k in range(4)])
    issuer = F.regexp_extract(entity, "^(?:github_pat_|gh[opsur]_|A[KS]IA|sk-|xox[a-z]-|AIza)", 0)
    access = F.concat(issuer, _same_format(_behind(issuer, entity), stream))
    secret = F.rpad(F.lit(""), F.length(entity), stream)
    hexed = F.when(F.length(entity) <= 128, F.substring(stream, F.lit(1), F.length(entity))).otherwise(secret)

    def named(script: str) -> Column:
        women, men = (F.array(*map(F.lit, GIVEN[g, script])) for g in "fm")
        given = F.when(gender == "f", women).when(gender == "m", men).when(_digits(stream, 5, 1) < 8, women).otherwise(men)
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        # Later attempts use more syllables, so there is always room for another name.
        family = F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(1), F.least(attempt + 2, F.lit(20))),
            lambda i: F.element_at(parts, (_digits(stream, 10 + 3 * i, 3) % len(SYLLABLES[script]) + 1).cast("int"))), ""))
        first = F.element_at(given, (_digits(stream, 1, 3) % 12 + 1).cast("int"))
        return F.when(kind == "family", family).when(attempt == 0, first).otherwise(F.concat(first, F.lower(family)))

    name = F.when(entity.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "secret", hexed).when(kind == "access key", access) \
        .when(kind == "ip6", _same_format(entity, stream, "abcdef")) \
        .when(kind.isin("phone", "number", "iban"), F.concat(_same_format(entity, stream), digits)).otherwise(name)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One row per distinct entity (kind, entity, gender) with its ``surrogate``; all differ, also from every entity.

    Each round writes the surrogates so far and draws again for those that
    clash, except the first of each group; it ends when none does.
    """
    spark = entities.sparkSession
    real = entities.select(F.lower("entity").alias("_plain"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = stored(spark, drawn.withColumn("surrogate", surrogate(
            F.col("kind"), F.col("entity"), F.col("gender"), F.col("attempt"), key)), "surrogates")
        # A group holds the few entities that happen to share a surrogate.
        read = drawn.select("entity", F.lower("surrogate").alias("_plain"))
        first = read.groupBy("_plain").agg(F.min("entity").alias("first"), F.count("*").alias("n"))
        shared = read.join(first.where("n > 1"), "_plain").where("entity > first").select("entity")
        taken = read.join(real, "_plain", "left_semi").select("entity")
        clashes = stored(spark, shared.union(taken).distinct().withColumn("clash", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return drawn.drop("attempt")
        drawn = drawn.drop("surrogate").join(clashes, "entity", "left") \
            .withColumn("attempt", F.col("attempt") + F.coalesce("clash", F.lit(0))).drop("clash")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``: how many places that were.

    A null text stays null and has none.  Surrogates belong to the entity and not
    to the document, so repeated rows stay alike.  A column n_entities is replaced.
    Documents without entities pass through; the others meet their surrogates
    in one join on a hash of their text, so that no column needs to be a key.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_entities")
    none = F.array().cast("array<string>")
    addressed = F.coalesce(F.regexp_extract_all("text", F.lit(ADDRESSED), F.lit(0)), none)
    found = docs.withColumn("_names", name_words(addressed))
    found = found.withColumn("_any", with_names(F.col("_names.entity")))
    found = found.withColumn("_found", F.coalesce(F.when(
        (F.size("_names") > 0) | F.col("text").rlike(HINT), F.regexp_extract_all("text", F.col("_any"), F.lit(0))), none))
    found = found.withColumn("_id", F.when(F.size("_found") > 0, F.sha2("text", 256)))
    others = F.filter(F.transform(F.array_distinct("_found"), lambda e: F.struct(
        e.alias("entity"), entity_kind(e).alias("kind"), F.lit(None).cast("string").alias("gender"))), lambda e: e["kind"].isNotNull())
    pairs = stored(spark, found.where("_id is not null").select("_id", F.explode(F.concat("_names", others)).alias("e"))
                   .select("_id", "e.*").distinct().withColumn("plain", plain(F.col("kind"), F.col("entity"))), "entities")
    # A word that is a family name anywhere has the surrogate of one everywhere.
    known = surrogates(pairs.groupBy(F.col("plain").alias("entity")).agg(
        F.min("kind").alias("kind"), F.min("gender").alias("gender")), key)
    known = known.select(F.col("entity").alias("plain"), "surrogate")
    maps = pairs.groupBy("_id", "entity").agg(F.min("kind").alias("kind"), F.min("plain").alias("plain")).join(known, "plain") \
        .withColumn("surrogate", in_format(F.col("kind"), F.col("entity"), F.col("surrogate"))) \
        .groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_map"))
    between = F.split("text", F.col("_any"), -1)

    def replaced(e: Column) -> Column:
        return F.coalesce(F.element_at("_map", e), F.array_join(F.transform(F.split(e, " "), lambda w: F.coalesce(F.element_at("_map", w), w)), " "), e)

    # Long numbers that are no card's are found too, and stay as they are.
    rebuilt = F.array_join(F.zip_with(between, F.transform("_found", replaced),
                                      lambda t, s: F.concat(t, F.coalesce(s, F.lit("")))), "")
    places = F.size(F.filter("_found", lambda e: replaced(e) != e))
    changed = found.where("_id is not null").join(maps, "_id", "left") \
        .withColumns({"n_entities": F.when(F.col("_map").isNull(), 0).otherwise(places),
                      "text": F.when(F.col("_map").isNull(), F.col("text")).otherwise(rebuilt)})
    return changed.select(*docs.columns, "n_entities").union(
        found.where("_id is null").select(*docs.columns, F.lit(0).alias("n_entities")))


def corpus_without_personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, by ``key`` or else the session's ``surrogate_key``."""
    return replace_personal_data(corpus_table(spark, root, "documents").select("doc_id", "text"), key or surrogate_key(spark))
