"""Replacing personal data by surrogates that keep its type, format and identity.

Addresses, numbers, keys and titled names become others of the same form: a name keeps its
script, case and the gender of its title, a number its length and punctuation. Surrogates
derive from a secret key. An entity has the same surrogate wherever it stands, in whatever
format; no two entities share one, and none equals an entity found in the texts. A title shows
what is a name; its words are then replaced wherever they stand in that text, also without a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.tables import stored

_TITLES = {
    "male": ("Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "M.", "Señor", "Sr", "Don", "Signor", "Signore", "Sig", "Senhor",
             "господин", "Господин", "г-н", "κύριος", "Κύριος", "κύριο", "κ"),
    "female": ("Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Fräulein", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora",
               "Sra", "Señorita", "Srta", "Doña", "Dra", "Signora", "Signorina", "Senhora", "госпожа", "Госпожа", "г-жа", "κυρία",
               "Κυρία", "κα"),
    "neutral": ("Dr", "Doctor", "Doktor", "Docteur", "Dott", "Prof", "Professor", "Professeur", "Profesor", "Rev", "Reverend",
                "доктор", "Доктор", "д-р", "профессор", "Профессор", "δρ", "Δρ"),
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _any_title(*genders: str) -> str:
    return "(?:" + "|".join(t.replace(".", r"\.") for g in genders for t in _TITLES[g]) + ")"


_TITLE = rf"(?<!\p{{L}}){_any_title(*_TITLES)}\.?\s+"
#: A word of a name. A genitive's ending is no part of it, and Smith-Jones has two.
_NAME = r"(?<![\p{L}\p{M}\p{N}])(?:\p{Lu}['’]\p{L}|\p{Lu})[\p{L}\p{M}]++(?:-\p{Ll}[\p{L}\p{M}]*+)*+"
#: Initials and particles before a word of a name; they stay.
_BEFORE = r"(?:\p{Lu}\. ?|(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|do|dos|du|la|le|ten|ter|bin|ibn|al|el|y|e)[ -]|[dl]['’])*"

#: What is replaced. Where two could match at a place, the first does.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(?\d{3}\)?[ -]\d{3}-\d{4}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "number": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "person": rf"(?:{_TITLE})+{_BEFORE}{_NAME}(?:[ -](?!{_TITLE}){_BEFORE}{_NAME})*",
}
ANY = "|".join(PATTERNS.values())
_NOT_NAMES = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "person")


def has_private_data(text: Column) -> Column:
    """Whether any pattern matches; texts without a digit, an @ or a title are told quickly."""
    possible = text.rlike("[0-9@]")
    for title in (t for titles in _TITLES.values() for t in titles):
        possible |= text.contains(title)
    return F.coalesce(possible & text.rlike(ANY), F.lit(False))

_SYLLABLES = {
    "Latin": "ba be bi bo da de do fa fe ga gi go ha he ja jo ka ke ko la le li lo ma me mi mo na ne ni no pa".split(),
    "Cyrillic": "ба бе би бо ва ве ви во га го да де ди до за зе ка ки ко ла ле ли ло ма ме ми мо на не ни но па".split(),
    "Greek": "βα βε βι βο γα γε γι γο δα δε δι δο ζα ζε κα κε κι κο λα λε λι λο μα με μι μο να νε νι νο πα πε".split(),
}
_ENDINGS = {"Latin": {"female": "na", "male": "ron", "neutral": "li", "family": "ler"},
            "Cyrillic": {"female": "на", "male": "рон", "neutral": "ли", "family": "лов"},
            "Greek": {"female": "να", "male": "ρων", "neutral": "λι", "family": "λης"}}


def _entity(value: Column) -> Column:
    """The kind, the canonical form, which is the same in any format, and the surface of a match that is no name."""
    kind = F.lit(None).cast("string")
    for name in reversed([k for k in PATTERNS if k != "person"]):
        kind = F.when(value.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    plain = F.when(kind.isin("email", "secret", "address"), F.lower(value)).otherwise(F.regexp_replace(value, "[^0-9A-Z]", ""))
    return F.struct(kind.alias("kind"), plain.alias("canon"), value.alias("surface"))


def _names(text: Column) -> Column:
    """The words of all titled names in a text, each with one kind: its role and its script."""

    def words(person: Column) -> Column:
        gender = F.when(person.rlike(rf"(?<!\p{{L}}){_any_title('female')}\.?\s"), "female").when(
            person.rlike(rf"(?<!\p{{L}}){_any_title('male')}\.?\s"), "male").otherwise("neutral")
        name = F.regexp_replace(person, rf"^(?:{_TITLE})+", "")
        found = F.regexp_extract_all(name, F.lit(_NAME), F.lit(0))
        given = F.size(found) - F.regexp_count(F.substring_index(name, " ", -1), F.lit(_NAME))

        def word(value: Column, place: Column) -> Column:
            script = F.when(value.rlike(r"\p{IsCyrillic}"), "Cyrillic").when(value.rlike(r"\p{IsGreek}"), "Greek").otherwise("Latin")
            role = F.when(place >= given, "family").otherwise(gender)
            return F.struct(F.lower(value).alias("canon"), F.concat_ws(" ", role, script).alias("kind"))

        return F.transform(found, word)

    # Of a word's kinds the first in the alphabet counts, so that a name without a gender gives way to one with it.
    persons = F.regexp_extract_all(text, F.lit(f"({PATTERNS['person']})"), F.lit(0))
    found = F.array_sort(F.array_distinct(F.flatten(F.transform(persons, words))))
    return F.filter(found, lambda x, k: (k == 0) | (F.get(found, k - 1)["canon"] != x["canon"]))


def _renamed(word: Column, names: Column) -> Column:
    """The surrogate of a word of a text by the map ``names``; null if it is no name there."""

    def shown(value: Column) -> Column:
        code = F.try_element_at(names, F.lower(value))
        return F.when(F.upper(value) == value, F.upper(code)).otherwise(F.initcap(code))

    # What follows a name after a hyphen, as in Smith-led, stays.
    first = F.substring_index(word, "-", 1)
    return F.coalesce(shown(word), F.concat(shown(first), F.substring(word, F.length(first) + 1, F.length(word))))


def _woven(between: Column, inserted: Column) -> Column:
    """The parts of a text with what stands between them."""
    return F.array_join(F.zip_with(between, F.concat(inserted, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _surrogate(key: str, attempt: int) -> Column:
    """A surrogate in canonical form for the columns kind and canon."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "canon").cast("binary"), 512)
    digits = F.translate(digest, "abcdef", "012345")

    def byte(k: int) -> Column:
        return F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int")

    def syllables(script: str, first: int, count: int) -> Column:
        known = F.array(*map(F.lit, _SYLLABLES[script]))
        return F.concat(*[F.element_at(known, byte(first + k) % len(_SYLLABLES[script]) + 1) for k in range(count)])

    # Later attempts have more syllables, so that there are always names left.
    more = 2 + attempt
    out = (F.when(F.col("kind") == "secret", F.substring(F.repeat(digest, 8), F.lit(1), F.length("canon")))
           .when(F.col("kind") == "address", F.concat_ws(".", *[(byte(k) % 254 + 1).cast("string") for k in range(4)]))
           .when(F.col("kind") == "email", F.concat(syllables("Latin", 0, more), F.lit("."), syllables("Latin", 20, more),
                                                    F.substring(digits, 100, 2), F.lit("@example.org")))
           .when(F.col("kind") == "iban", F.concat(F.substring("canon", 1, 2), F.substring(digits, F.lit(1), F.length("canon") - 2))))
    for script, endings in _ENDINGS.items():
        for role, ending in endings.items():
            out = out.when(F.col("kind") == f"{role} {script}", F.concat(syllables(script, 0, more), F.lit(ending)))
    return out.otherwise(F.concat(F.substring("canon", 1, 1), F.substring(digits, F.lit(1), F.length("canon") - 1)))


def _assigned(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each entity (kind, canon), none used twice and none an entity itself."""
    done, left, attempt = None, entities, 0
    while True:
        tried = stored(left.withColumn("code", _surrogate(key, attempt)))
        used = entities.select("kind", F.col("canon").alias("code"))
        if done is not None:
            used = used.unionByName(done.select("kind", "code"))
        won = stored(tried.groupBy("kind", "code").agg(F.min("canon").alias("canon")).join(used, ["kind", "code"], "left_anti")
                     .select("kind", "canon", "code"))
        done = won if done is None else done.unionByName(won)
        left = tried.drop("code").join(won, ["kind", "canon"], "left_anti")
        if left.isEmpty():
            return done
        attempt += 1


def _rendered() -> Column:
    """The surrogate ``code`` in the format of ``surface``."""
    # Letters and digits are replaced one by one, and what stands between them stays.
    filled = F.aggregate(
        F.split("surface", ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda s, c: F.when(c.rlike("[0-9A-Z]"), F.struct(
            F.concat(s["text"], F.substring("code", s["used"] + 1, F.lit(1))).alias("text"), (s["used"] + 1).alias("used"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))))["text"]
    is_upper = (F.upper("surface") == F.col("surface")) & (F.lower("surface") != F.col("surface"))
    return (F.when(F.col("kind").isin("phone", "social", "number", "iban"), filled)
            .when(is_upper, F.upper("code")).otherwise(F.col("code")))


def with_surrogates(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with all personal data in its texts replaced; see ``PATTERNS`` for what that is.

    Whoever lacks ``key`` can't tell which surrogate an entity gets. ``count`` names a column for
    the number of replacements, in which each word of a name counts. Texts without personal data, nulls and all other columns stay as
    they are, repeated rows stay repeated, and an empty table gives an empty one.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"({_NOT_NAMES})"), F.lit(0))
    is_private = has_private_data(F.col(text))
    private = docs.where(is_private).select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), found.alias("found"),
                                            _names(F.col(text)).alias("names"))
    private = stored(private.withColumn("list_key", F.sha2(F.to_json(F.struct("found", "names")).cast("binary"), 256)))

    lists = stored(private.groupBy("list_key").agg(F.first("found").alias("found"), F.first("names").alias("names")))
    values = lists.select(F.explode("found").alias("value")).distinct()
    units = stored(values.select("value", _entity(F.col("value")).alias("unit")).select("value", "unit.*"))
    words = lists.select("list_key", F.explode("names").alias("name")).select("list_key", "name.*")
    codes = stored(_assigned(stored(units.select("kind", "canon").unionByName(words.select("kind", "canon")).distinct()), key))
    replaced = stored(units.join(codes, ["kind", "canon"]).select("value", _rendered().alias("surrogate")))
    in_lists = (lists.select("list_key", F.posexplode("found").alias("place", "value")).join(replaced, "value")
                .groupBy("list_key").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("surrogates")))
    renamed = words.join(codes, ["kind", "canon"]).groupBy("list_key").agg(
        F.map_from_entries(F.collect_list(F.struct("canon", "code"))).alias("names"))
    both = stored(in_lists.join(renamed, "list_key", "full"))

    def without_names(part: Column) -> Column:
        """A part of a text with its names replaced, and how many words that are."""
        capital = F.regexp_extract_all(part, F.lit(f"({_NAME})"), F.lit(0))
        new = F.transform(capital, lambda word: _renamed(word, F.col("names")))
        kept = F.zip_with(new, capital, lambda a, b: F.coalesce(a, b))
        return F.struct(_woven(F.split(part, _NAME, -1), kept).alias("text"), F.size(F.array_compact(new)).alias("n"))

    parts = F.transform(F.split("text", _NOT_NAMES, -1), lambda part: F.when(F.col("names").isNotNull(), without_names(part)).otherwise(
        F.struct(part.alias("text"), F.lit(0).alias("n"))))
    surrogates = F.coalesce("surrogates", F.array().cast("array<string>"))
    changed = private.drop("found", "names").join(both, "list_key").select("row", surrogates.alias("surrogates"), parts.alias("parts")).select(
        "row", _woven(F.col("parts.text"), F.col("surrogates")).alias("new_text"),
        (F.size("surrogates") + F.aggregate("parts.n", F.lit(0), lambda a, b: a + b)).alias("n"))
    columns = [F.col("new_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    out, same = changed.select(*columns, *([F.col("n").alias(count)] if count else [])), docs.where(~is_private)
    return same.select("*", *([F.lit(0).alias(count)] if count else [])).unionByName(out)
