"""Replace personal data by keyed surrogates of the same kind.

Every detected entity gets a made-up value of its own type, gender, script and layout. The
value follows from a secret key and the entity's canonical form, so all mentions of one
entity, in any document and spelling, get the same one, and nobody without the key can
repeat the mapping. Two entities never share a surrogate, and none equals a real entity of
the corpus: such collisions are found on the table of distinct entities and drawn anew.

Names are found after titles and mapped word by word. So "Mr. John Smith", "Mr. Smith" and a
bare "Smith" elsewhere in the same document still name one person afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import private_folder, stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_LETTER = r"[\p{L}\p{M}]"
_NAME_WORD = rf"\p{{Lu}}(?:['’]?{_LETTER})+"
_NAME = rf"(?:\p{{Lu}}\. ?){{0,2}}{_NAME_WORD}(?:(?: \p{{Lu}}\.)? {_NAME_WORD}|-{_NAME_WORD}){{0,2}}"
#: Places where a word begins or ends.
_WORD_EDGE = rf"(?<={_LETTER})(?!{_LETTER})|(?<!{_LETTER})(?={_LETTER})"
#: One more digit of a phone number, with what may stand before it.
_MORE = r"[ \xA0.()/-]{0,2}\d"
#: Phone numbers, the likelier reading first. Where a country's numbers have one length, a number that
#: follows the phone number is not taken for a part of it.
_PHONES = (
    rf"(?:\+|00(?=\d{{1,3}}[ \xA0.-]))(?:(?:1|7|44|52|57|63|9[0-2])(?: ?\(0\))?(?:{_MORE}){{10}}"
    rf"|(?:27|3[134]|4[18]|61|351|380|420)(?: ?\(0\))?(?:{_MORE}){{9}}|86(?:{_MORE}){{11}})",
    rf"\+[1-9](?:{_MORE}){{7,14}}",
    r"(?:\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"(?:[78][ -]?)?(?:\(\d{3}\) ?|\d{3}[ -])\d{3}[ -]\d\d[ -]\d\d",
    r"(?<!ISBN[ :]{1,2})1?[2-9]\d\d[2-9]\d{6}",
    # With the zero dialled inside a country; dates, times and longer rows of numbers are not meant.
    rf"(?<!ISBN[ :]{{1,2}})(?=\(?0[1-9])(?!\d\d[./-]\d\d[./-]\d{{4}}|\d\d(?:[ .-]\d\d){{6}})\(?0(?:{_MORE}){{9,10}}(?!:)",
)
#: What stays of a phone number's canonical form: the country code, or the zero in its place.
_COUNTRY = r"^(?:0|\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))"
#: What is looked for, by type. Earlier types win where two begin at the same place. Each begins with a
#: cheap look at the characters around, as most places in a text begin nothing.
PATTERNS = {
    "email": r"(?:\G|(?<![\p{L}\d._%+-]))[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)*\.\p{L}{2,}",
    "secret": r"""(?<=[\s"'=:])(?=[A-Za-z0-9_/+-]{16})"""
              r"""(?<=(?i:token|secret|passwd|password|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[A-Za-z0-9_/+-]{16,}"""
              # Access keys of cloud accounts, known by their form alone.
              r"""|(?=A[KS]IA)(?<!\w)A[KS]IA[0-9A-Z]{16}(?!\w)""",
    "phone": rf"(?=[+(\d])(?<![\w.+])(?:{'|'.join(_PHONES)})(?![\w-])",
    "insured": r"(?=\d)(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "card": r"(?=\d)(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ip": rf"(?=\d)(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "woman": rf"(?<= )(?=\p{{Lu}})(?<=\b(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|г-жа) ){_NAME}",
    "man": rf"(?<= )(?=\p{{Lu}})(?<=\b(?:Mr\.?|Herr|Monsieur|Señor|г-н) ){_NAME}",
}
_ANY = "|".join(f"({p})" for p in PATTERNS.values())
#: A text with none of these has no match, which is much cheaper to see.
_SIGNS, _TITLES = r"[@=:\d]", ("Mr", "Ms", "Miss", "Frau", "Herr", "Madame", "Monsieur", "Señor", "г-жа", "г-н")

#: Parts of made-up names, one per hexadecimal digit, by script; the endings sound female and male.
SYLLABLES = {
    "latin": ("ba da fe ga ha jo ka le mi no pe ra so ta vi zo", "lina mara", "lon mar"),
    "greek": ("βα δα φε γα ζο κα λε μι νο πε ρα σο τα βι ξο θε", "λινα μαρα", "λον μαρ"),
    "cyrillic": ("ба да ве га до жа ка ле ми но пе ра со та ви зо", "лина мара", "лон мар"),
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string whose last digit is the check digit."""
    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b)


def _is_name(kind: Column) -> Column:
    return kind.isin("woman", "man")


def _phone(mention: Column) -> Column:
    """A plus sign and all digits from the country code on, or a number whose country is unknown as it is."""
    digits = F.regexp_replace(mention, r"\(0\)|[^\d+]", "")
    for begin, code in ((r"^00", "+"), (r"^8(?=\d{10}$)", "+7"), (r"^(?=[2-9]\d{9}$)", "+1"), (r"^(?=[1-9]\d{10})", "+")):
        digits = F.regexp_replace(digits, begin, code)
    return digits


def _canonical(kind: Column, mention: Column) -> Column:
    """One form for all spellings of an entity."""
    return (F.when(kind == "phone", _phone(mention)).when(kind.isin("card", "insured"), _digits(mention))
            .when(kind == "email", F.lower(mention)).otherwise(mention))


def mentions(docs: DataFrame) -> DataFrame:
    """Every match in ``text`` in order, with its ``place``, ``kind`` and ``entity``.

    A long number is a card only if its check digit is right; others have no kind and stay.
    A name has a row for each of its words, numbered by ``nth``; initials are none.
    """
    found = F.arrays_zip(*(F.regexp_extract_all("text", F.lit(_ANY), F.lit(i + 1)).alias(k) for i, k in enumerate(PATTERNS)))
    rows = docs.select("key", "text_hash", F.posexplode(found).alias("place", "match"))
    kind = F.coalesce(*(F.when(F.col(f"match.{k}") != "", F.lit(k)) for k in PATTERNS))
    rows = rows.select("key", "text_hash", "place", kind.alias("kind"), F.concat(*(F.col(f"match.{k}") for k in PATTERNS)).alias("mention"))
    is_entity = (F.col("kind") != "card") | (_luhn_sum(_digits(F.col("mention"))) % 10 == 0)
    rows = rows.withColumn("kind", F.when(is_entity, F.col("kind")))
    words = F.regexp_extract_all(F.lower("mention"), F.lit(rf"({_LETTER}{{2,}})"), F.lit(1))
    entities = F.when(_is_name(F.col("kind")), words).otherwise(F.array(_canonical(F.col("kind"), F.col("mention"))))
    return rows.select("*", F.posexplode_outer(entities).alias("nth", "entity"))


def _surrogate(secret: str | Column) -> Column:
    """The canonical surrogate of ``kind`` and ``entity``, for a number of earlier attempts."""
    drawn = F.sha2(F.concat_ws("\n", F.lit(secret), "kind", "entity", F.col("attempt").cast("string")), 256)
    digits, size = F.translate(drawn, "abcdef", "012345"), F.length("entity")
    letters = F.translate(drawn, "0123456789", "ghijklmnop")
    leading = F.translate(F.substring(digits, 1, 1), "01", "89")
    country = F.regexp_extract("entity", _COUNTRY, 0)
    national = F.substr(F.concat(leading, F.substring(digits, 2, 2), leading, F.substring(digits, 4, 16)),
                        F.lit(1), size - F.length(country))
    body = F.concat(leading, F.substr(digits, F.lit(11), size - 2))
    check = ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")
    octets = [(F.conv(F.substring(drawn, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]

    def name(script: str) -> Column:
        syllables, women, men = (F.array(*map(F.lit, x.split())) for x in SYLLABLES[script])
        # Every attempt has sixteen times the names of the one before, so free ones never run out.
        places = F.sequence(F.lit(2), F.col("attempt") + 5)
        parts = F.transform(places, lambda i: F.element_at(syllables, F.conv(F.substr(drawn, i, F.lit(1)), 16, 10).cast("int") + 1))
        last = F.conv(F.substring(drawn, 1, 1), 16, 10).cast("int") % 2 + 1
        end = F.when(F.col("kind") == "woman", F.element_at(women, last)).otherwise(F.element_at(men, last))
        return F.concat(F.array_join(parts, ""), end)

    return (F.when(F.col("kind") == "email", F.concat(F.substring(letters, 1, 12), F.lit("@example.org")))
            .when(F.col("kind") == "phone", F.concat(country, national))
            .when(F.col("kind") == "card", F.concat(body, check))
            # Numbers that begin with a nine are never issued.
            .when(F.col("kind") == "insured", F.concat(F.lit("9"), F.substring(digits, 1, 8)))
            .when(F.col("kind") == "ip", F.concat_ws(".", *octets))
            .when(F.col("kind") == "secret", F.rpad(drawn, size, drawn))
            .when(F.col("entity").rlike(r"\p{IsCyrillic}"), name("cyrillic"))
            .when(F.col("entity").rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin")))


def _draw(entities: DataFrame, secret: str) -> DataFrame:
    """Adds the ``surrogate``. The secret comes as a row of data, since plans, with their literals, are logged."""
    key = entities.sparkSession.sql("SELECT * FROM VALUES (:secret) AS t(secret_key)", {"secret": secret})
    return entities.crossJoin(F.broadcast(key)).withColumn("surrogate", _surrogate(F.col("secret_key"))).drop("secret_key")


def assign(entities: DataFrame, secret: str, folder: str | None = None) -> DataFrame:
    """A distinct ``surrogate`` for every distinct ``kind`` and ``entity``, none of them an entity itself.

    The tables written on the way, with real values beside made-up ones, lie in ``folder`` if given.
    """
    every = stored(entities.distinct(), "entities", folder)
    drawn = stored(_draw(every.withColumn("attempt", F.lit(0)), secret), "surrogates", folder)
    while True:
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"))
        real = every.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        checked = (drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                   .withColumn("again", (F.col("owner") != F.col("entity")) | F.col("real").isNotNull()))
        if checked.where("again").isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        drawn = stored(_draw(checked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
                             .select("kind", "entity", "attempt"), secret), "surrogates", folder)


def _laid_out(mention: Column, surrogate: Column) -> Column:
    """The surrogate's digits at the places of the mention's last ones, for numbers with their own layout."""
    size, width = F.length(_digits(mention)), F.length(surrogate)

    def put(char: Column, place: Column) -> Column:
        nth = F.length(_digits(F.substr(mention, F.lit(1), place + 1))) - size + width
        return F.when(char.rlike(r"\d") & (nth > 0), F.substr(surrogate, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(mention, ""), put), "")


def _renamed(text: Column, *names: Column) -> Column:
    """The text with each capitalised word that is a key of a map replaced by the value in the first such map."""
    def put(word: Column) -> Column:
        new = F.coalesce(*(F.try_element_at(n, F.lower(word)) for n in names))
        return F.when(word.rlike(r"^\p{Lu}") & new.isNotNull(), F.when(word == F.upper(word), F.upper(new)).otherwise(
            F.initcap(new))).otherwise(word)

    return F.array_join(F.transform(F.split(text, _WORD_EDGE, -1), put), "")


def _n_named(text: Column, *names: Column) -> Column:
    """How many names ``_renamed`` replaces; neighbouring words are one name."""
    words = F.split(text, _WORD_EDGE, -1)
    known = F.transform(words, lambda w: F.when(w.rlike(r"^\p{Lu}") & F.coalesce(
        *(F.try_element_at(n, F.lower(w)) for n in names)).isNotNull(), "N").when(w.isin(" ", "-"), " ").otherwise("."))
    return F.regexp_count(F.array_join(known, ""), F.lit("N(?: N)*")).cast("long")


def replace_entities(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key, its ``text`` with surrogates for personal data, and ``n_replaced``.

    A name found after a title is also replaced where it stands without one in the same document.
    Null texts stay null. Documents without a match are passed through and not shuffled. The
    finished texts are stored, and all tables with real values are deleted before this returns.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hinted = reduce(or_, (F.contains("text", F.lit(title)) for title in _TITLES), F.col("text").rlike(_SIGNS))
    matched = F.coalesce(hinted & F.col("text").rlike(_ANY), F.lit(False))
    with private_folder(docs.sparkSession, "personal-data") as folder:
        hit = stored(rows.where(matched).withColumn("text_hash", F.xxhash64("text")), "personal-texts", folder)
        done = stored(_replaced(hit, secret, folder), "replaced-texts")
    return (rows.where(~matched).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(done)
            .select(F.col("key").alias(key), "text", "n_replaced"))


def _replaced(hit: DataFrame, secret: str, folder: str) -> DataFrame:
    """``key``, new ``text`` and ``n_replaced`` of the documents with matches."""
    found = stored(mentions(hit), "mentions", folder)
    names = assign(found.where("kind is not null").select("kind", "entity"), secret, folder)
    national = F.regexp_replace("surrogate", _COUNTRY, "")
    written = (F.when(F.col("kind") == "phone", _laid_out(F.col("mention"), national))
               .when(F.col("kind").isin("card", "insured"), _laid_out(F.col("mention"), F.col("surrogate")))
               .when(_is_name(F.col("kind")), F.col("mention"))
               .when(F.col("mention") == F.upper("mention"), F.upper("surrogate")).otherwise(F.col("surrogate")))
    replaced = (found.join(names, ["kind", "entity"], "left")
                .select("key", "text_hash", "place", F.coalesce("nth", F.lit(0)).alias("nth"), "kind", "entity", "surrogate",
                        F.coalesce(written, "mention").alias("value")).distinct())
    # One text's mentions, in order, go between the pieces of text around them.
    first = F.col("nth") == 0

    def words_of(kind: str) -> Column:
        return F.map_from_entries(F.collect_set(F.when(
            (F.col("kind") == kind) & F.col("surrogate").isNotNull(), F.struct("entity", "surrogate")))).alias(kind)

    values = replaced.groupBy(F.col("key").alias("value_key"), F.col("text_hash").alias("value_hash")).agg(
        F.array_sort(F.collect_list(F.when(first, F.struct("place", "value", "kind")))).alias("values"), words_of("woman"), words_of("man"),
        F.count_if(first & F.col("surrogate").isNotNull()).alias("n_replaced"))
    named, women, men = F.size("woman") + F.size("man") > 0, F.col("woman"), F.col("man")

    def put(piece: Column, i: Column) -> Column:
        value, kind = F.get(F.col("values.value"), i), F.get(F.col("values.kind"), i)
        new = F.when(kind == "woman", _renamed(value, women)).when(kind == "man", _renamed(value, men)).otherwise(value)
        return F.concat(F.when(named, _renamed(piece, men, women)).otherwise(piece), F.coalesce(new, F.lit("")))

    pieces = F.split("text", _ANY, -1)
    bare = F.when(named, F.aggregate(pieces, F.lit(0).cast("long"), lambda n, piece: n + _n_named(piece, men, women))).otherwise(0)
    return hit.join(values, F.col("key").eqNullSafe(F.col("value_key")) & (F.col("text_hash") == F.col("value_hash"))).select(
        "key", F.array_join(F.transform(pieces, put), "").alias("text"), (F.col("n_replaced") + bare).alias("n_replaced"))
