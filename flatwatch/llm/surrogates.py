"""Replace personal data with surrogates that keep its type and format.

E-mail addresses, phone and card numbers, IP addresses, secret hex tokens and
names behind a form of address or a common given name are found by pattern.  Each distinct entity of
the corpus gets one surrogate, derived from a secret key: letters become
letters, digits digits, and names become names of the same gender and script.
Equal entities keep equal surrogates in every document, in any spelling of
case or punctuation, and different entities never share one.  Card and phone
numbers are permuted among all numbers of their length, which cannot collide;
other surrogates that collide with each other or with a real entity are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.scratch import Scratch

# Repeated groups are bounded throughout, since the regex engine takes stack space for every repeat.
#: A host has 127 parts at most.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,126}\p{L}{2,}"
TOKEN = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])"
CARD = r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\p{N})"
#: Groups of digits may have up to six signs between them, as in badly extracted text.
PHONE = (r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[^\p{L}\p{N}\n]{0,6})?\(?\d{3}[^\p{L}\p{N}\n]{1,6}\d{3}[^\p{L}\p{N}\n]{1,6}\d{3,4}"
         r"(?![\p{L}\p{N}])|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?![\p{L}\p{N}])"
         r"|(?<![\p{L}\p{N}.,])[01]?\d{10}(?![\p{L}\p{N}])")
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|paní|г-жа|госпожа"
MALE = "Mr|Mister|Herr|Señor|Sr|Monsieur|pan|г-н|господин"
TITLE = rf"(?:(?:{FEMALE}|{MALE}|Dr|Doctor|Doktor|Prof|Professor|Sir|Dame|Lady|Lord|д-р|доктор|профессор)\.? )"
#: Given names that show a person without a form of address; words that often start a sentence are not among them.
FEMALE_GIVEN = (
    "Alice Alexandra Amanda Amy Ana Andrea Angela Anita Anja Anke Ann Anna Anne Annette Antonia Barbara Beatriz Birgit "
    "Brigitte Camille Carla Carmen Carol Caroline Catherine Charlotte Chloé Christine Claire Claudia Cristina Deborah "
    "Diana Dorothy Elena Elisabeth Elizabeth Emily Emma Eva Françoise Gabriele Hannah Heike Helen Helena Ingrid Isabel "
    "Isabelle Jana Jane Janet Jennifer Jessica Joan Johanna Julia Julie Karen Karin Katharina Katherine Kathleen Kateřina "
    "Laura Lena Linda Lisa Lucía Lucie Margaret Maria María Marie Marta Martina Mary Melissa Michelle Monika Nancy Natalia "
    "Nathalie Nicole Olga Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Ruth Sabine Sandra Sara Sarah "
    "Sharon Silvia Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valérie Vanessa Veronika Victoria Virginia "
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна").split()
MALE_GIVEN = (
    "Aaron Adam Alan Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian Bruno Carl "
    "Carlos Charles Christian Christopher Daniel David Dennis Diego Dieter Donald Edward Emil Eric Erik Felix Fernando "
    "Florian Francisco François Frank Frédéric Gary George Gerald Gregory Günter Hans Heinrich Henri Henry Jack Jacob "
    "Jacques James Jan Jason Javier Jean Jeffrey Jerry Jiří Joachim Johannes John Jonathan José Joseph Joshua Juan Jürgen "
    "Karl Keith Kenneth Kevin Klaus Lars Larry Laurent Louis Luc Luis Lukas Manuel Marc Marco Markus Martin Matthew Matthias "
    "Michael Michel Miguel Nicholas Nicolas Olivier Oliver Pablo Patrick Paul Pedro Peter Petr Philip Philippe Pierre Rafael "
    "Ralf Raymond Richard Robert Roger Ronald Ryan Samuel Scott Sebastian Stefan Stephen Steven Thomas Timothy Tobias Tom "
    "Tomáš Uwe Walter Werner William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей").split()
WORD = r"\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’-]\p{L}{2,}){0,4}"
#: Grouped by first letter, so that most words are passed over after one comparison.
GIVEN = "|".join(f"{first}(?:{'|'.join(n[1:] for n in FEMALE_GIVEN + MALE_GIVEN if n[0] == first)})"
                 for first in sorted({n[0] for n in FEMALE_GIVEN + MALE_GIVEN}))
NAME = rf"(?<!\p{{L}})(?:{TITLE}{{1,4}}{WORD}(?: {WORD})?|(?=\p{{Lu}})(?:{GIVEN})(?:[ -](?:{GIVEN}))? {WORD})"
ANY = "|".join([EMAIL, TOKEN, CARD, ADDRESS, PHONE, NAME])

#: Syllables that names are made of, per script.
SYLLABLES = {"latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
             "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split()}
#: Endings per script for female given names, male given names and family names.
ENDINGS = {"latin": ("na", "n", "ler"), "cyrillic": ("на", "н", "енко")}


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _entities(match: Column, people: Column) -> Column:
    """The entities in one match as structs (kind, value); a name can hold a given and a family name."""
    def one(kind: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    digits = F.regexp_replace(match, r"\D", "")
    return (F.when(_is(match, EMAIL), one("email", F.lower(match)))
            .when(_is(match, TOKEN), one("token", F.lower(match)))
            .when(_is(match, ADDRESS), one("address", match))
            .when(_is(match, CARD), one("card", digits))
            .when(_is(match, NAME), _people(match))
            .when(match.rlike(r"\d"), one("phone", digits))
            .otherwise(F.slice(F.filter(people, lambda p: p["value"] == F.lower(match)), 1, 1)))


def _people(match: Column) -> Column:
    """(kind, value) of the names in a match: the last is the family name."""
    words = F.split(F.regexp_replace(match, f"^{TITLE}{{1,4}}", ""), " ")
    given = F.when(match.rlike(rf"^(?:{FEMALE})\b") | words[0].isin(FEMALE_GIVEN), "female").otherwise("male")
    return F.transform(words, lambda w, i: F.struct(
        F.when(i == F.size(words) - 1, "family").otherwise(given).alias("kind"), F.lower(w).alias("value")))


def _draw(stream: Column, i: Column, below: int) -> Column:
    """The i-th number of a hex stream, below the given limit."""
    return F.conv(F.substring(stream, (i % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int") % below


def _surrogate(kind: Column, value: Column, stream: Column, attempt: int) -> Column:
    """A surrogate for one entity, in the entity's own lower-case form."""
    letters = F.split(value, "")

    def spell(hexadecimal: bool) -> Column:
        def char(c: Column, i: Column) -> Column:
            return (F.substring(F.lit("0123456789abcdef"), _draw(stream, i, 16) + 1, F.lit(1)) if hexadecimal else
                    F.when(c.rlike(r"\d"), _draw(stream, i, 10).cast("string"))
                    .when(c.rlike(r"\p{IsCyrillic}"), F.substring(F.lit("абвгдежзиклмнопрстуфхц"), _draw(stream, i, 22) + 1, F.lit(1)))
                    .when(c.rlike(r"\p{L}"), F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _draw(stream, i, 26) + 1, F.lit(1)))
                    .otherwise(c))

        return F.array_join(F.transform(letters, char), "")

    # An address keeps its last domain label; the other parts change.
    top = F.regexp_extract(value, r"\.[^.]+$", 0)
    more = F.lit("x" * (attempt // 4))  # should all short addresses be taken, longer ones are not
    email = F.concat(more, F.expr("left(spelled, length(spelled) - length(top))"), "top")

    def name(script: str) -> Column:
        syllables = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        body = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2 + attempt // 4)),
                                        lambda i: F.element_at(syllables, _draw(stream, i, len(SYLLABLES[script])) + 1)), "")
        ends = ENDINGS[script]
        return F.concat(body, F.when(kind == "female", ends[0]).when(kind == "male", ends[1]).otherwise(ends[2]))

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(stream, i, 254) + 1).cast("string")), ".")
    return F.when(kind == "email", email).when(kind == "token", spell(True)).when(
        kind == "address", octets).when(
        value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")), spell(False), top


def _permuted(kind: Column, digits: Column, key: str) -> Column:
    """Another number of the same length and first digit; different numbers stay different.

    The halves of the other digits are shifted in turn by a keyed hash of the other half.
    """
    size = F.length(digits) - 1
    sizes = [F.floor(size / 2), size - F.floor(size / 2)]
    halves = [F.substring(digits, F.lit(2), sizes[0].cast("int")), F.substring(digits, (sizes[0] + 2).cast("int"), sizes[1].cast("int"))]
    for turn in range(4):
        one = turn % 2
        stream = F.sha2(F.concat_ws("|", F.lit(key), kind, size.cast("string"), F.lit(str(turn)), halves[1 - one]), 256)
        shift = F.conv(F.substring(stream, 1, 14), 16, 10).cast("long")
        moved = (halves[one].cast("long") + shift) % F.pow(F.lit(10), sizes[one]).cast("long")
        halves[one] = F.lpad(moved.cast("string"), sizes[one].cast("int"), "0")
    return F.concat(F.substring(digits, 1, 1), *halves)


def assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """(kind, value, surrogate) for each distinct entity, without two equal surrogates of a kind.

    Numbers are permuted.  Other entities whose draw is already taken, drawn by a
    smaller entity, or itself an entity of the corpus are drawn again until none
    is left; names and e-mail addresses grow longer meanwhile.
    """
    is_number = F.col("kind").isin("card", "phone")
    numbers = entities.filter(is_number).withColumn("surrogate", _permuted(F.col("kind"), F.col("value"), key))
    return numbers.union(_drawn_surrogates(entities.filter(~is_number), key, scratch))


def _drawn_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    waiting, taken, attempt = entities, None, 0
    while True:
        stream = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", F.lit(str(attempt))), 512)
        surrogate, spelled, top = _surrogate(F.col("kind"), F.col("value"), F.col("stream"), attempt)
        drawn = waiting.select("kind", "value", stream.alias("stream")).withColumns({"spelled": spelled, "top": top})
        drawn = scratch.write(drawn.select("kind", "value", surrogate.alias("surrogate")), f"drawn-{attempt}")
        free = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        free = free.join(entities.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            free = free.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        free = scratch.write(free.select("kind", "value", "surrogate"), f"free-{attempt}")
        taken = free if taken is None else taken.union(free)
        waiting = drawn.join(free, ["kind", "value"], "left_anti").select("kind", "value")
        if waiting.isEmpty():
            return taken
        attempt += 1


def _rendered(match: Column, surrogates: Column) -> Column:
    """A match with its surrogates in its own format: digit groups, case and form of address."""
    first = surrogates[0]
    digits = F.array_join(F.transform(F.split(match, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(first, F.length(F.regexp_replace(F.substring(match, F.lit(1), i + 1), r"\D", "")), F.lit(1))
    ).otherwise(c)), "")
    title = F.regexp_extract(match, f"^{TITLE}{{0,4}}", 0)
    name = F.array_join(surrogates, " ")
    shouted = (match == F.upper(match)) & match.rlike(r"\p{L}")
    return (F.when(_is(match, f"{EMAIL}|{TOKEN}"), F.when(shouted, F.upper(first)).otherwise(first))
            .when(_is(match, ADDRESS), first)
            .when(match.rlike(r"\d"), digits)
            .otherwise(F.concat(title, F.when(shouted, F.upper(name)).when(match == F.lower(match), name).otherwise(F.initcap(name)))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column n_replaced; rows and other columns stay.

    ``key`` is a secret: the same key gives the same surrogates in every run
    over the same documents.  A name found once is also replaced where it
    stands alone in the same document, in capitals or small letters; names of
    up to three letters only with a capital, since many are ordinary words.  Null texts
    stay null.  Only documents with personal data are shuffled.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    names = [c for c in docs.columns if c != "n_replaced"]
    found = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = docs.filter(~found).select(*names, F.lit(0).alias("n_replaced"))

    people = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(f"({NAME})"), F.lit(0)), _people))
    rows = docs.filter(found).select(F.struct(*names).alias("row"), "text", F.xxhash64("doc_id", "text").alias("text_key"),
                                     F.array_distinct(people).alias("people"))
    # Longer names first, so that a double name is not taken for its first half.
    values = F.array_sort(F.transform("people", lambda p: p["value"]), lambda a, b: F.length(b) - F.length(a))
    alone = F.array_join(F.transform(values, lambda v: F.when(
        F.length(v) < 4, F.concat(F.lit(r"(?-i:(?=\p{Lu}))"), v)).otherwise(v)), "|")
    pattern = F.when(F.size("people") == 0, F.lit(ANY)).otherwise(
        F.concat(F.lit(ANY + r"|(?<!\p{L})(?iu:"), alone, F.lit(r")(?!\p{L})")))
    rows = scratch.write(rows.withColumn("pattern", pattern).select(
        "row", "text_key", "people", F.split("text", F.col("pattern")).alias("between"),
        F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("matches")), "rows")

    each = rows.select("text_key", "people", F.posexplode("matches").alias("at", "match")).distinct()
    each = each.select("text_key", "at", "match", F.posexplode(_entities(F.col("match"), F.col("people"))).alias("part", "entity"))
    each = scratch.write(each.select("text_key", "at", "match", "part", "entity.*"), "entities")
    surrogates = assign_surrogates(each.select("kind", "value").distinct(), key, scratch)
    parts = each.join(surrogates, ["kind", "value"]).groupBy("text_key", "at", "match").agg(
        F.array_sort(F.collect_list(F.struct("part", "surrogate"))).getField("surrogate").alias("surrogates"))
    new = parts.select("text_key", F.struct("at", _rendered(F.col("match"), F.col("surrogates")).alias("new")).alias("new"))
    new = new.groupBy("text_key").agg(F.array_sort(F.collect_list("new")).getField("new").alias("new"))
    text = F.array_join(F.zip_with("between", F.coalesce("new", F.array().cast("array<string>")),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = rows.join(new, "text_key", "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in names],
        F.size("matches").alias("n_replaced"))
    return clean.unionByName(changed)
