"""Replacing personal data by surrogates of the same kind.

Emails, phone and card numbers, addresses, secrets and titled names are found by patterns. Each distinct one
gets a surrogate drawn by a keyed hash: digits for digits and letters for letters in the same format, names
in the same script and, for given names, of the gender that the title tells. The same entity gets the same surrogate
everywhere, however it is written; a name that a text gives with a title is replaced there without one too.
Surrogates that two entities share, or that are themselves an entity of the corpus, are drawn again, so different
entities stay different. All repetitions in the patterns are bounded or possessive, as Java's matcher needs stack for others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import store

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Titles before a name and the gender that they tell.
TITLES = {"m": "Mr|Herr|Monsieur|Señor|Sr|Signor|господин|г-н", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|г-жа", "n": "Dr|Prof|Mx"}
_TITLE = rf"(?:{'|'.join(t for ts in TITLES.values() for t in ts.split('|'))})(?!\p{{L}})"
#: One or more titles, with what a degree adds to them.
_TITLES = rf"{_TITLE}(?:\.?-Ing)?\.?(?: (?:med|dent|vet|phil|jur|rer|nat|pol|oec|theol|habil|h|c)\.){{0,5}}"
_TITLES = rf"{_TITLES}(?: {_TITLES}){{0,4}}"
#: An initial, or a capitalised word with all its letters, also behind hyphens and apostrophes, but without an English 's and the like.
_WORD = (rf"(?!{_TITLE}|(?:Jr|II|III|IV|PhD|MD|Esq)(?!\p{{L}}))\p{{Lu}}(?:\.(?:-\p{{Lu}}\.){{0,3}}|[\p{{L}}\p{{M}}]*+"
         r"(?:(?:-|['’](?!(?:[sSdD]|ll|re|ve)(?!\p{L})))[\p{L}\p{M}]++){0,5}+)")
_NAME = rf"(?:(?:von|van|de|del|di|da|dos|du)(?: (?:der|den|dem|de|het|la|las|los))? )?{_WORD}"
#: What each kind looks like. Where two could match, the first does.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z_-]{20,})(?![0-9A-Za-z])",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\d+])(?:\d{13,19}|\d{4}(?: \d{4}){2,3}(?: \d{1,3}(?!\.?\d))?|\d{4}(?:-\d{4}){2,3}(?:-\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}}){_TITLES} {_NAME}(?: {_NAME}){{0,7}}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: For texts with a titled name: also every capitalised word, which may be a later mention.
_ANY_OR_WORD = _ANY + r"|(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]++"
#: Rounds of drawing anew for surrogates that collide. Entities beyond what a format can tell apart share one then.
MOST_ATTEMPTS = 40
#: What every text with personal data has: an @, a digit, the start of a secret or a title. It is found much faster than the patterns.
_HINT = rf"[@\d]|AKIA|gh[opsu]_|sk-|[a-f]{{32}}|[A-F]{{32}}|(?=[{''.join(sorted({t[0] for ts in TITLES.values() for t in ts.split('|')}))}])(?<!\p{{L}}){_TITLE}"
#: Given names by script and gender, and syllables that surnames are built from.
GIVEN = {"latin": {"m": "Adam Bruno David Emil Felix Hugo Leo Martin Oscar Simon", "f": "Alma Clara Diana Elena Irene Julia Laura Maria Nora Sara",
                   "n": "Alex Andrea Chris Jamie Kim Robin Sam Sascha Toni Noa"},
         "cyrillic": {"m": "Антон Борис Виктор Денис Иван Лев Олег Павел Роман Юрий", "f": "Алла Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
                      "n": "Валя Женя Саша Слава Шура"}}
SYLLABLES = {"latin": "ba del fen gar hol kam lin mor nes pol ran sel tor ven wal zan", "cyrillic": "ба вен гор дан зор кам лин мор нес пол ран сел тор фан хол ян"}
_CYRILLIC = r"\p{IsCyrillic}"


def _pick(words: str, draw: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words.split())), (F.pmod(draw, F.lit(len(words.split()))) + 1).cast("int"))


def _by_script(value: Column, make) -> Column:
    return F.when(value.rlike(_CYRILLIC), make("cyrillic")).otherwise(make("latin"))


def kind_of(value: Column) -> Column:
    """The kind of a match; ``word`` for what is no personal data by itself, such as card numbers with a wrong check digit."""
    kind = F.when(value.rlike(f"^(?:{PATTERNS['name']})$"), "name").otherwise("word")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        own = F.when(F.call_function("luhn_check", F.regexp_replace(value, r"\D", "")), name).otherwise("word") if name == "card" else F.lit(name)
        kind = F.when(value.rlike(f"^(?:{pattern})$"), own).otherwise(kind)
    return kind


def canonical(kind: Column, value: Column) -> Column:
    """What all ways to write an entity have in common: digits of numbers, the lower-cased email, the surname."""
    return (F.when(kind.isin("card", "ssn", "phone"), F.regexp_replace(value, r"\D", ""))
            .when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(kind == "email", F.lower(value))
            .when(kind == "name", F.initcap(F.translate(F.element_at(F.split(value, " "), -1), "’", "'"))).otherwise(value))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The canonical form of the surrogate that a keyed hash draws for an entity."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, entity, attempt.cast("string")), 256)

    def draw(at) -> Column:
        return F.shiftrightunsigned(F.xxhash64(seed, at), 1)

    def scrambled(text: Column, kept: Column) -> Column:
        letters = F.when(text.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

        def change(c: Column, at: Column) -> Column:
            def among(first: str, n) -> Column:
                return F.char(F.lit(ord(first)) + F.pmod(draw(at), n))
            return (F.when(at < kept, c).when(c.rlike("[0-9]"), among("0", F.lit(10))).when(c.rlike("[A-Z]"), among("A", letters))
                    .when(c.rlike(r"\p{L}"), among("a", letters)).otherwise(c))
        return F.array_join(F.transform(F.split(text, ""), change), "")

    more = F.when(attempt > 2, F.pmod(draw(F.lit(-1)), F.lit(10_000)).cast("string")).otherwise("")  # where short forms run out
    email = F.concat(scrambled(F.substring_index(entity, "@", 1), F.lit(0)), more, F.lit("@example."), _pick("com net org", draw(F.lit(-2))))
    octets = F.concat_ws(".", F.lit("10"), *[F.pmod(draw(F.lit(k)), F.lit(256)).cast("string") for k in range(3)])
    surname = _by_script(entity, lambda s: F.initcap(F.concat(*[_pick(SYLLABLES[s], draw(F.lit(k))) for k in range(3)], F.when(
        attempt > 2, F.concat(*[_pick(SYLLABLES[s], draw(F.lit(k))) for k in range(3, 6)])).otherwise(""))))
    prefix = F.when(kind == "iban", 2).when(entity.rlike("^(AKIA|gh[opsu]_)"), 4).when(entity.startswith("sk-"), 3).when(
        kind.isin("card", "phone"), 1).otherwise(0)
    return F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "name", surname).otherwise(scrambled(entity, prefix))


def written_like(kind: Column, value: Column, entity: Column) -> Column:
    """The surrogate ``entity`` in the format in which ``value`` was written."""
    signs = F.split(value, "")
    filled = F.aggregate(signs, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda done, c: F.when(
        c.rlike("[0-9A-Z]"), F.struct(F.concat(done["out"], F.substring(entity, done["at"], F.lit(1))).alias("out"), (done["at"] + 1).alias("at"))).otherwise(
        F.struct(F.concat(done["out"], c).alias("out"), done["at"].alias("at"))))["out"]
    titles = F.regexp_extract(value, rf"^{_TITLES} ", 0)
    words = F.split(F.substring(value, F.length(titles) + 1, F.length(value)), " ")
    gender = F.when(titles.rlike(rf"(?<!\p{{L}})(?:{TITLES['f']})(?!\p{{L}})"), "f").when(
        titles.rlike(rf"(?<!\p{{L}})(?:{TITLES['m']})(?!\p{{L}})"), "m").otherwise("n")

    def given(word: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(word, entity), 1)
        new = _by_script(value, lambda s: F.when(gender == "f", _pick(GIVEN[s]["f"], chance)).when(
            gender == "m", _pick(GIVEN[s]["m"], chance)).otherwise(_pick(GIVEN[s]["n"], chance)))
        return F.when(word.rlike(r"^\p{Ll}"), word).when(word.endswith("."), F.concat(F.substring(new, 1, 1), F.lit("."))).otherwise(new)

    before = F.transform(F.slice(words, 1, F.size(words) - 1), given)
    name = F.concat(titles, F.array_join(F.concat(before, F.array(entity)), " "))
    return F.when(kind.isin("card", "ssn", "phone", "iban"), filled).when(kind == "name", name).otherwise(entity)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Distinct (kind, entity) with a ``surrogate`` that no other entity has and that is no entity itself."""
    table = store(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)))
    real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    for _ in range(MOST_ATTEMPTS):
        owners = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count(F.lit(1)).alias("n"))
        taken = owners.join(real, ["kind", "surrogate"], "left").filter("n > 1 OR real")
        if taken.isEmpty():
            break
        again = F.coalesce(F.col("real") | (F.col("owner.entity") != F.col("entity")), F.lit(False))
        table = store(table.join(taken, ["kind", "surrogate"], "left").select(
            "kind", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"), "surrogate", again.alias("again")).withColumn(
            "surrogate", F.when(F.col("again"), surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)).otherwise(F.col("surrogate"))).drop("again"))
    return table.select("kind", "entity", "surrogate")


def names_by_word(named: DataFrame) -> DataFrame:
    """(place, value, mention): for every word of the titled names of a text, initials aside, the word that replaces it."""
    def words(name: str) -> Column:
        return F.split(F.regexp_replace(name, rf"^{_TITLES} ", ""), " ")

    pairs = named.filter("kind = 'name'").select("place", F.explode(F.arrays_zip(words("value").alias("old"), words("new").alias("new"))).alias("w"))
    return pairs.filter(F.col("w.old").rlike(r"^\p{Lu}[\p{L}\p{M}]")).groupBy("place", F.col("w.old").alias("value")).agg(F.min("w.new").alias("mention"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its ``text`` with surrogates, and ``n_replaced``, the number of places changed.

    ``key`` makes the surrogates reproducible for those who know it. Texts without personal data, null and
    empty ones come back as they are, with 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = F.coalesce(F.col("text").rlike(_HINT) & F.col("text").rlike(_ANY), F.lit(False))
    clean = rows.filter(~found).withColumn("n_replaced", F.lit(0).cast("long"))
    # The changes depend on the text alone, so equal texts share them.
    named = F.col("text").rlike(PATTERNS["name"])
    hit = rows.filter(found).withColumn("place", F.sha2(F.col("text").cast("binary"), 256))
    matches = F.when(named, F.regexp_extract_all("text", F.lit(_ANY_OR_WORD), F.lit(0))).otherwise(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    spots = store(hit.select("place", F.posexplode(matches).alias("at", "value")).distinct()
                  .withColumn("kind", kind_of(F.col("value"))).withColumn("entity", canonical(F.col("kind"), F.col("value"))))
    entities = spots.filter("kind <> 'word'")
    table = surrogate_table(entities.select("kind", "entity").distinct(), key)
    changed_spots = entities.join(table, ["kind", "entity"]).withColumn("new", written_like(F.col("kind"), F.col("value"), F.col("surrogate")))
    words = spots.filter("kind = 'word'").join(names_by_word(changed_spots), ["place", "value"], "left").withColumn("new", F.coalesce("mention", "value"))
    changes = (changed_spots.select("place", "at", "value", "new").unionByName(words.select("place", "at", "value", "new"))
               .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("changes"),
                                     F.count_if(F.col("new") != F.col("value")).alias("n_replaced")))
    between = F.when(named, F.split("text", _ANY_OR_WORD, -1)).otherwise(F.split("text", _ANY, -1))
    parts = F.zip_with(between, F.col("changes"), lambda part, c: F.concat(part, F.coalesce(c["new"], F.lit(""))))
    changed = hit.join(changes, "place").select("id", F.array_join(parts, "").alias("text"), "n_replaced")
    return clean.unionByName(changed).withColumnRenamed("id", id_col)
