"""Personal data replaced by surrogates of the same kind and format.

A surrogate follows from a key and the entity, so an entity has the same one in all documents.
Before any text is changed, all distinct entities are checked: no two get the same surrogate, and
no surrogate is an entity that occurs.  Those that clash are drawn again.

A name after a form of address is a person's.  The other mentions of that full name or surname in
the same text are replaced as well, and a surname has one surrogate with and without a given name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.storage import scratch, stored, text_id, unused

MAX_DRAWS = 50

# Forms of address by gender; the name after one is a person's.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "κ."],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "κα"],
}
# Given names by script and gender, and syllables of surnames by script.
GIVEN = {
    "latin": {"m": ["Adrian", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Victor"],
              "f": ["Alice", "Clara", "Diana", "Elena", "Irene", "Julia", "Laura", "Marta", "Nora", "Sofia"]},
    "cyrillic": {"m": ["Антон", "Борис", "Виктор", "Иван", "Олег"], "f": ["Анна", "Вера", "Ирина", "Мария", "Ольга"]},
    "greek": {"m": ["Αλέξης", "Γιώργος", "Νίκος", "Πέτρος", "Στέλιος"], "f": ["Άννα", "Ελένη", "Ζωή", "Μαρία", "Σοφία"]},
}
SYLLABLES = {
    "latin": ["ba", "den", "fer", "gan", "hol", "ker", "lin", "mor", "nes", "pal", "ros", "sen", "tav", "ver", "win", "zel"],
    "cyrillic": ["бар", "вел", "дан", "зор", "кам", "лев", "мир", "нов", "пав", "рад", "сав", "тер", "фед", "хар", "чер", "шев"],
    "greek": ["αρ", "βα", "γκι", "δη", "καρ", "λα", "μαν", "νι", "παπ", "ρο", "σταυ", "τσα", "φιλ", "χρι", "ψα", "ωρ"],
}

# Capitalised words that may stand before a surname and are no given names.
NO_GIVEN_NAMES = """
A After Also An And As At Because Before But By Captain Dear Doctor Dr Finally For From He Her Here His How However I If In
It Its Lady Later Lord Meanwhile My No Not Now Of On Or Our President Prof Professor She Since Sir So That The Then There They
This To Today Tomorrow Was We What When Where While Who Why With Yes Yesterday You
Aber Als Am Auf Auch Bei Da Das Dem Den Der Die Ein Eine Er Es Für Heute Hier Im Ist Mit Nach Sie Und Von Wenn Wie Wir Zu
Au Aussi Avec Dans De Des Du Elle En Et Hier Il Je La Le Les Mais Nous Par Pour Quand Que Qui Si Un Une Vous
Con Cuando Del El Ella En Hoy Las Los Para Pero Por Según Una Y Ya
""".split()
_NAME = r"\p{Lu}[\p{L}'’-]{1,40}"
_ANY_TITLE = "|".join(t.replace(".", r"\.") for titles in TITLES.values() for t in sorted(titles, key=len, reverse=True))
# Phone numbers without a country code: (555) 123-4567, 1-555-123-4567, 555.123.4567, (030) 123 4567, 030/1234567, 01 23 45 67 89.
_NATIONAL = "|".join([
    r"(?:1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}",
    *(rf"(?:1{mark})?\d{{3}}{mark}\d{{3}}{mark}\d{{4}}" for mark in ("-", r"\.")),
    r"(?<!\d )(?:1 )?\d{3} \d{3} \d{4}(?! \d)",
    r"\(0\d{1,4}\)[ /-]?\d{3,4}[ -]?\d{2,5}",
    r"0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}",
    r"0\d(?:[ .-]\d{2}){4}",
])
# In this order; each begins where a word or number begins, so that long runs are read once.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,24}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "secret": r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,4})?(?!\d)",
    "phone": rf"(?<![\p{{L}}\p{{N}}])\+\d{{1,3}}(?:[ .-]?\(?\d{{2,4}}\)?){{2,5}}(?!\d)|(?<![\p{{L}}\p{{N}}]|\d[./-])(?:{_NATIONAL})(?![\p{{L}}\p{{N}}]|[./-]\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "person": rf"(?<!\p{{L}})(?:{_ANY_TITLE})\.? {_NAME}(?: {_NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
_TITLED = rf"^((?:{_ANY_TITLE})\.? )"
_MALE = rf"^(?:{'|'.join(t.replace('.', chr(92) + '.') for t in TITLES['m'])})\.? "


def _name(raw: Column) -> Column:
    """A person's name without title, possessive ending and closing quotes."""
    return F.regexp_replace(F.regexp_replace(raw, _TITLED, ""), "(?:['’]s|['’-])+$", "")


def _surname(name: Column) -> Column:
    return F.regexp_extract(name, "[^ ]+$", 0)


def _untitled(names: Column) -> Column:
    """What to add to ENTITY so that it finds these people without a title, too; NULL for no names.

    A capitalised word before a known surname is taken as a given name.
    """
    surnames = F.array_join(F.array_distinct(F.transform(names, _surname)), "|")
    given = rf"(?:(?!(?:{'|'.join(NO_GIVEN_NAMES)}) ){_NAME} )?"
    pattern = F.concat(F.lit(rf"|(?<![\p{{L}}\p{{N}}]|\p{{L}}['’-]){given}(?:"), surnames, F.lit(r")(?:['’]s)?(?![\p{L}\p{N}]|['’-]\p{L})"))
    return F.when(F.size(names) > 0, pattern)


def _is_kind(raw: Column) -> Column:
    """The first kind whose pattern fits the whole mention."""
    kind = F.lit(None)
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(raw.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _script(raw: Column) -> Column:
    name = _name(raw)
    return F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _given(raw: Column, men: Column, women: Column) -> Column:
    """The given name as an entity of its surname, NULL without one; ``men`` and ``women`` are the names after titles."""
    name, surname = _name(raw), _surname(_name(raw))
    by_surname = F.array_contains(men, surname) & ~F.array_contains(women, surname)
    gender = F.when(F.array_contains(men, name), "m").when(F.array_contains(women, name), "f").when(by_surname, "m").otherwise("f")
    return F.when(name.contains(" "), F.concat_ws(" ", _script(raw), gender, surname, F.regexp_extract(name, "^[^ ]+", 0)))


def _entity(raw: Column, kind: Column) -> Column:
    """What mentions of one entity have in common: digits, a surname, or text without case."""
    digits = F.regexp_replace(raw, "[^0-9]", "")
    name = F.concat_ws(" ", _script(raw), _surname(_name(raw)))
    return F.when(kind.isin("phone", "card", "ssn", "iban"), digits).when(kind == "person", name).otherwise(F.lower(raw))


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def _surrogate(kind: Column, entity: Column, key: str, draw: int) -> Column:
    """A value of the same kind, made from a keyed digest."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(draw)), kind, entity, F.lit(key)), 512)

    def number(k: int) -> Column:  # 60 bits of the digest
        return F.conv(F.substring(digest, 15 * k + 1, 15), 16, 10).cast("long")

    digits = F.concat(*(F.lpad((number(k) % 10**15).cast("string"), 15, "0") for k in range(3)))
    # The first digit stays: it tells the country or the issuer.
    digits = F.concat(F.substring(entity, 1, 1), F.substring(digits, F.lit(1), F.length(entity) - 1))
    ip = F.concat_ws(".", *((F.shiftright(number(0), 8 * k) % 254 + 1).cast("string") for k in range(4)))
    letters = F.translate(F.substring(digest, 1, 12), "0123456789abcdef", "bdfgklmnprstaeio")
    email = F.concat(letters, F.lit("@"), F.translate(F.substring(digest, 20, 6), "0123456789abcdef", "bdfgklmnprstaeio"), F.lit(".example.org"))
    person = given = F.lit(None)
    for script, genders in GIVEN.items():
        surname = F.initcap(F.concat(*(_pick(SYLLABLES[script], F.shiftright(number(1), 6 * k)) for k in range(min(10, 3 + draw // 2)))))
        person = F.when(entity.startswith(f"{script} "), F.concat(F.lit(f"{script} "), surname)).otherwise(person)
        for gender, names in genders.items():
            # A surname may have more given names than there are here, so later draws join several.
            several = F.concat_ws("-", *(_pick(names, number(k)) for k in range(2, 3 + min(5, draw // 2))))
            given = F.when(entity.startswith(f"{script} {gender} "), F.concat(F.regexp_extract(entity, "^.* ", 0), several)).otherwise(given)
    secret = F.substring(digest, F.lit(1), F.length(entity))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "secret", secret).when(kind == "person", person).when(kind == "given", given).otherwise(digits)


def _in_format(raw: Column, kind: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate written as the mention was: separators, letter case and title are kept."""
    fixed = F.split(raw, "[0-9]", -1)
    digits = F.concat(F.split(surrogate, ""), F.array(F.lit("")))
    numbered = F.array_join(F.zip_with(fixed, digits, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    last = "[^ ]+$"
    names = F.concat_ws(" ", F.regexp_extract(given, last, 0), F.regexp_extract(surrogate, last, 0))
    named = F.concat(F.regexp_extract(raw, _TITLED, 1), names, F.regexp_extract(raw, "(?:['’]s|['’-])*$", 0))
    plain = F.when(raw == F.upper(raw), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind.isin("phone", "card", "ssn", "iban"), numbered).when(kind == "person", named).when(kind == "ip", surrogate).otherwise(plain)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity); surrogates differ from each other and from all entities.

    Fails when a kind has no free values left after MAX_DRAWS draws.
    """
    entities = stored(entities, "entities")
    taken, rest, done = entities.select("kind", F.col("entity").alias("surrogate")), entities, None
    for draw in range(MAX_DRAWS):
        drawn = rest.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, draw))
        new = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        new = stored(new.select("kind", "entity", "surrogate"), "surrogates")
        done = new if done is None else done.union(new)
        rest = stored(rest.join(new, ["kind", "entity"], "left_anti"), "entities")
        if rest.isEmpty():
            return done
        taken = taken.union(new.select("kind", "surrogate"))
    raise RuntimeError("too many entities of one kind for distinct surrogates")


def with_surrogates(docs: DataFrame, key: str, count: str = "n_entities") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and the number of them in the column ``count``.

    Found are e-mail and IP addresses, long hexadecimal secrets, IBANs, phone, social security
    and card numbers, and names that follow a form of address somewhere in the text.  Everything else in a text stays as it
    is; NULL texts stay NULL, with a count of 0.  A column of ``docs`` named like ``count`` is replaced.
    Repeated rows stay, each with the same replacements.

    Texts are searched once and written with what was found.  Those without an entity go straight to
    the result; only the others meet their replacements.
    """
    docs = docs.drop(count)
    raw, id_ = unused(docs, "mentions"), unused(docs, "text_key")
    with scratch(docs.sparkSession) as keep:
        searched = F.coalesce(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))
        scanned = keep(docs.withColumns({raw: searched, id_: text_id(F.col("text"))}), "scanned")
        found = scanned.filter(F.size(raw) > 0).select("text", F.col(id_).alias("id"), F.col(raw).alias("raw"))
        found = found.withColumn("untitled", _untitled(F.transform(F.filter("raw", lambda x: x.rlike(_TITLED)), _name)))
        men = F.transform(F.filter("raw", lambda x: x.rlike(_MALE)), _name)
        women = F.transform(F.filter("raw", lambda x: x.rlike(_TITLED) & ~x.rlike(_MALE)), _name)
        every = F.regexp_extract_all("text", F.concat(F.lit(ENTITY), F.col("untitled")), F.lit(0))
        found = found.select("id", "untitled", men.alias("men"), women.alias("women"), F.when(F.col("untitled").isNull(), F.col("raw")).otherwise(every).alias("raw"))
        found = stored(found.dropDuplicates(["id"]), "mentions")
        mentions = found.select("id", "untitled", "men", "women", F.posexplode("raw").alias("at", "raw")).withColumn("kind", F.coalesce(_is_kind(F.col("raw")), F.lit("person")))
        given = F.when(F.col("kind") == "person", _given(F.col("raw"), F.col("men"), F.col("women")))
        first = F.when(F.col("at") == 0, F.col("untitled"))
        mentions = stored(mentions.select("id", "at", "raw", "kind", first.alias("untitled"), _entity(F.col("raw"), F.col("kind")).alias("entity"), given.alias("given")), "mentions")
        full = mentions.filter("given IS NOT NULL")
        entities = mentions.select("kind", "entity").union(full.select(F.lit("given"), "given")).distinct()
        surrogates = stored(assign(entities, key), "surrogates")
        names = surrogates.filter("kind = 'given'").select(F.col("entity").alias("given"), F.col("surrogate").alias("new_given"))
        mentions = mentions.filter("given IS NULL").withColumn("new_given", F.lit(None).cast("string")).unionByName(full.join(names, "given"))
        written = F.struct("at", _in_format(F.col("raw"), F.col("kind"), F.col("surrogate"), F.col("new_given")).alias("new"))
        new = mentions.join(surrogates, ["kind", "entity"]).groupBy("id").agg(F.array_sort(F.collect_list(written))["new"].alias("new"), F.max("untitled").alias("untitled"))
        new = keep(new, "replacements")

    untitled, written = unused(docs, "untitled"), unused(docs, "written")
    every = F.split("text", F.concat(F.lit(ENTITY), F.col(untitled)), -1)
    around = F.when(F.col(untitled).isNull(), F.split("text", ENTITY, -1)).otherwise(every)
    text = F.array_join(F.zip_with(around, F.col(written), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    rows = scanned.filter(F.size(raw) > 0).join(new.toDF(id_, written, untitled), id_)
    replaced = rows.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns), F.size(written).alias(count))
    plain = scanned.filter(F.size(raw) == 0).select(*(F.col(f"`{c}`") for c in docs.columns), F.lit(0).alias(count))
    return plain.union(replaced)
