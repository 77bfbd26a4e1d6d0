"""Find and mask personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers: the protected
entities. A word that stands in the same texts as an entity can reveal it even when the entity
itself is masked, wherever in the text it stands. How much it reveals is measured on the corpus:
the pointwise mutual information of word and entity, as a share of the entity's own information
content. At 1 the word never occurs without the entity. Words above one threshold are generalised, and above a
higher one removed, at every place in the texts that hold the entity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.decontamination import lower_words, shingles
from sparkfold.llm.text import content_key, in_blocks, let, running, shared_table

#: Pattern of each kind, in the order in which spans with equal starts are listed. Possessive
#: quantifiers and the look-behinds keep the search linear on very long runs of one character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "generalised", "removed"]
MASKS = ["<EMAIL>", "<IP>", "<CARD>", "<PHONE>", "<WORD>", ""]

#: What a text must contain to be searched for a kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

WORD = r"\p{L}{3,}+"

#: Near copies agree in at least one of BANDS groups of ROWS minimum hashes: at a shingle similarity
#: of 0.8 in 99.7% of the cases, at 0.15 (a common signature, say) in 3%.
BANDS, ROWS = 8, 3

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


@dataclass
class Disclosure:
    """Which words reveal an entity: how much, and in how many different texts at least."""

    generalise: float = 0.9
    remove: float = 0.97
    min_texts: int = 3


def _matches(text: Column, pattern: str | Column) -> Column:
    """Start and value of every non-overlapping match, in order.

    The pieces between the matches and the matches themselves add up to the text, so their
    lengths give the positions.
    """
    pieces_and_matches = F.struct(
        F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found")
    )

    def place(cut: Column) -> Column:
        lengths = F.transform(cut["found"], lambda f, i: F.length(F.get(cut["pieces"], i)) + F.length(f))
        return let(
            running(lengths, add),
            lambda ends: F.transform(
                cut["found"],
                lambda f, i: F.struct((F.get(ends, i) - F.length(f)).cast("int").alias("start"), f.alias("value")),
            ),
        )

    return let(pieces_and_matches, place)


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _entities_of(text: Column, number: int, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(
        valid,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(number).alias("kind"),
            (m["start"] + F.length(m["value"])).cast("int").alias("end"),
            m["value"].alias("value"),
        ),
    ).cast(SPAN)
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))


def entities(text: Column) -> Column:
    """The personal data in a text: start, kind (index in KINDS), end and value, by start and kind.

    Positions are code points, the end exclusive.
    """
    return F.array_sort(F.concat(*(_entities_of(text, n, kind) for n, kind in enumerate(PATTERNS))))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)), F.lower))


def _places_of(text: Column, spans: Column, words: Column) -> Column:
    """Spans of every occurrence of ``words`` (word and kind) that no entity covers."""
    forms = F.filter(
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)),
        lambda form: F.array_contains(words["word"], F.lower(form)),
    )
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    placed = F.transform(
        let(pattern, lambda p: _matches(text, p)),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.filter(words, lambda w: w["word"] == F.lower(m["value"]))[0]["kind"].alias("kind"),
            (m["start"] + F.length(m["value"])).cast("int").alias("end"),
            F.lower(m["value"]).alias("value"),
        ),
    )
    return let(F.array_sort(F.concat(spans, placed.cast(SPAN))), _uncovered_words)


def _uncovered_words(spans: Column) -> Column:
    """The words among sorted spans of entities and words that overlap no entity."""
    n_kinds = len(PATTERNS)
    entity_ends = F.transform(spans, lambda s: F.when(s["kind"] < n_kinds, s["end"]).otherwise(0))

    def free(s: Column, i: Column, reached: Column) -> Column:
        # Words don't overlap each other: a span that starts inside a word is an entity.
        entity_inside = F.coalesce(F.get(spans, i + 1)["start"] < s["end"], F.lit(False))
        return (s["kind"] >= n_kinds) & (F.get(reached, i) <= s["start"]) & ~entity_inside

    return let(running(entity_ends, F.greatest), lambda r: F.filter(spans, lambda s, i: free(s, i, r)))


def _origins(texts: DataFrame) -> DataFrame:
    """key and origin of every text; near copies have the same origin, the smallest key among them."""

    def band(hashes: Column, number: int) -> Column:
        seeds = range(number * ROWS, (number + 1) * ROWS)
        least = [F.array_min(F.transform(hashes, lambda h, seed=seed: F.xxhash64(h, F.lit(seed)))) for seed in seeds]
        return F.xxhash64(F.lit(number), *least)

    bands = let(shingles(lower_words(F.col("text"))), lambda s: F.array(*(band(s, n) for n in range(BANDS))))
    banded = shared_table(texts.select("key", F.explode(bands).alias("band")), "text-bands")
    first = banded.groupBy("band").agg(F.min("key").alias("first"))
    return banded.join(first, "band").groupBy("key").agg(F.min("first").alias("origin"))


def revealing_words(texts: DataFrame, limits: Disclosure) -> DataFrame:
    """Spans of the words that reveal an entity of their text: key and spans.

    ``texts`` is the result of ``_search``. All frequencies are counts of distinct texts. Near
    copies are no further evidence: a pair of word and entity needs ``min_texts`` different origins.
    """
    holders = texts.where(F.size("spans") > 0)
    held = holders.select("key", F.explode(F.array_distinct("spans.value")).alias("entity"))
    of_entity = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    held = shared_table(held.join(of_entity.where(F.col("n_entity") >= limits.min_texts), "entity"), "held-entities")
    most = held.agg(F.max("n_entity")).first()[0]
    if most is None:
        return texts.select("key", "spans").limit(0)
    n_texts = texts.count()

    def most_texts(n_entity: Column) -> Column:
        """A word in more texts than this can't reach the threshold, even if it's beside every entity."""
        return 1.000001 * n_entity * F.pow(n_texts / n_entity, F.lit(1 - limits.generalise))

    of_word = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    rare = of_word.where((F.col("n_word") >= limits.min_texts) & (F.col("n_word") <= most * (n_texts / most) ** (1 - limits.generalise) * 1.000001))
    sharing = shared_table(holders.join(held.select("key").distinct(), "key", "left_semi"), "entity-texts")
    words = sharing.select("key", F.explode("words").alias("word")).join(rare, "word")
    pairs = held.join(words, "key").where(F.col("n_word") <= most_texts(F.col("n_entity")))
    pairs = shared_table(pairs.join(_origins(sharing), "key"), "entity-words")
    pair = ["entity", "word", "n_entity", "n_word"]
    together = (
        pairs.groupBy(*pair, "origin")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*pair)
        .agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("origins"))
        .where(F.col("origins") >= limits.min_texts)
    )
    information = F.log(F.lit(n_texts) / F.col("n_entity"))
    mutual = F.log(F.lit(n_texts) * F.col("n_both") / (F.col("n_entity") * F.col("n_word")))
    scored = together.select(
        "entity", "word", F.when(information > 0, mutual / information).alias("disclosure")
    ).where(F.col("disclosure") >= limits.generalise)
    kind = F.when(F.col("disclosure") >= limits.remove, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    revealing = (
        pairs.select("key", "entity", "word")
        .join(scored, ["entity", "word"])
        .groupBy("key", "word")
        .agg(F.max(kind).alias("kind"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "kind")).alias("revealing"))
    )
    return sharing.join(revealing, "key").select(
        "key", _places_of(F.col("text"), F.col("spans"), F.col("revealing")).alias("spans")
    )


def _search(docs: DataFrame) -> DataFrame:
    """Every distinct text: key, its entities, the words outside them, and the text if it has entities."""

    def described(text: Column, spans: Column) -> Column:
        some = F.size(spans) > 0
        rest = F.when(some, mask(text, spans, [" "] * len(MASKS))).otherwise(text)
        return F.struct(
            content_key(text).alias("key"),
            spans.alias("spans"),
            F.array_join(let(rest, _words), " ").alias("words"),
            F.when(some, text).alias("text"),
        )

    one = let(F.coalesce("text", F.lit("")), lambda text: let(entities(text), lambda spans: described(text, spans)))
    # Generated rows, unlike a column, are computed once.
    found = docs.select(F.inline(F.array(one))).dropDuplicates(["key"])
    # Joined words take less room in the shuffle than an array of them.
    return found.withColumn("words", F.array_remove(F.split("words", " "), ""))


def find_personal_data(docs: DataFrame, limits: Disclosure | None = None) -> DataFrame:
    """One row per document: doc_id, its ``entities`` and the ``revealing`` words' spans."""
    found = shared_table(_search(docs), "personal-data")
    revealing = revealing_words(found, limits or Disclosure())
    spans = found.where(F.size("spans") > 0).select("key", "spans")
    empty = F.array().cast(SPAN)
    return (
        docs.select("doc_id", content_key(F.col("text")).alias("key"))
        .join(spans.withColumnRenamed("spans", "e"), "key", "left")
        .join(revealing.withColumnRenamed("spans", "r"), "key", "left")
        .select("doc_id", F.coalesce("e", empty).alias("entities"), F.coalesce("r", empty).alias("revealing"))
    )


def mask(text: Column, spans: Column, masks: list[str] = MASKS) -> Column:
    """The text with each span replaced by its kind's mask; overlapping spans become one mask.

    ``spans`` are sorted. Each stretch of kept text lies between the furthest end so far and the
    next start. The text is first cut into one part for each block of stretches, as finding a place
    in a text takes time in proportion to its length.
    """
    labels = F.array(*map(F.lit, masks))

    def stretches(reached: Column) -> Column:
        every = F.transform(
            spans,
            lambda s, i: F.struct(
                F.coalesce(F.get(reached, i - 1), F.lit(0)).alias("from"), s["start"].alias("to"), s["kind"].alias("kind")
            ),
        )
        return F.filter(every, lambda s: s["from"] <= s["to"])

    def masked(block: Column) -> Column:
        first, end = F.get(block, F.lit(0))["from"], F.get(block, F.size(block) - 1)["to"]
        part = F.struct(first.alias("at"), F.substring(text, first + 1, end - first).alias("text"))
        return let(
            part,
            lambda p: F.array_join(
                F.transform(
                    block,
                    lambda s: F.concat(
                        F.substring(p["text"], s["from"] - p["at"] + 1, s["to"] - s["from"]), labels[s["kind"]]
                    ),
                ),
                "",
            ),
        )

    def whole(reached: Column) -> Column:
        end = F.coalesce(F.get(reached, F.size(reached) - 1), F.lit(0))
        parts = F.transform(in_blocks(stretches(reached)), masked)
        return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))

    return let(running(F.transform(spans, lambda s: s["end"]), F.greatest), whole)


def mask_personal_data(docs: DataFrame, limits: Disclosure | None = None) -> DataFrame:
    """``docs`` with entities and revealing words masked in ``text``; other columns as they are.

    NULL texts stay NULL.
    """
    revealing = revealing_words(shared_table(_search(docs), "personal-data"), limits or Disclosure())
    revealing = revealing.select(F.col("key").alias("text_key"), F.col("spans").alias("more"))
    rows = docs.select(content_key(F.col("text")).alias("text_key"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = rows.join(revealing, "text_key", "left")
    text = F.col("row.text")
    spans = F.array_sort(F.concat(entities(text), F.coalesce("more", F.array().cast(SPAN))))
    masked = let(F.struct(text.alias("text"), spans.alias("spans")), lambda r: F.when(F.size(r["spans"]) > 0, mask(r["text"], r["spans"])).otherwise(r["text"]))
    return rows.withColumn("row", F.col("row").withField("text", masked)).select("row.*")
