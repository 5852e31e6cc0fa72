"""Finding personal data: known formats first, then what stands in their place.

E-mail and IP addresses, card numbers and phone numbers have formats of their
own. They also seed a bootstrap: the two words before them and the two words
after them become patterns, and an identifier of unknown format in the same
place is likely personal too. Patterns and identifiers form a graph whose scores
are passed back and forth for a few rounds: a pattern is as good as the
identifiers it surrounds, an identifier as good as its best pattern. Identifiers
accepted in one round bring their own patterns into the next.

Everything is Spark SQL. Each format is matched once by splitting the text at
its matches, so positions follow from the lengths of the pieces; only texts with
a digit or an @ are matched at all. All patterns are linear in the length of the text.

Defined results: NULL text is empty and holds nothing. Spans are in code points,
the end exclusive. Rows that agree in id and text are one text. Columns other
than id and text are not read. An identifier that was discovered is reported
wherever it occurs, so short numbers, which mean many things, are never candidates.
A match with fewer than two words on a side has no pattern on that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.sources.tables import shared_dir

KINDS = ("email", "ip", "card", "phone", "context")

#: Each format may start where a run of its characters starts, or right after
#: the last match; starts within a run can't match more and would cost time.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit or an @ in it.
WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

#: A word that may be an identifier has a letter or an @, or at least six digits.
CANDIDATE = r"[\p{L}@]|(?:[0-9][^0-9]*+){6}"

#: A pattern counts from this number of accepted identifiers on.
MIN_SEEDS = 3
#: The least score of an accepted identifier.
MIN_CONFIDENCE = 0.5
ROUNDS = 4

_SPACE, _WORD = r"[\x20\x09-\x0D]++", r"[^\x20\x09-\x0D]++"
#: The two whole words before and after the word that holds a match. Tried only
#: where a word starts, so the time is linear in the length of the text.
_BEFORE = rf"(?<![^\x20\x09-\x0D])({_WORD}{_SPACE}{_WORD}){_SPACE}(?:{_WORD})?\z"
_AFTER = rf"\A(?:{_WORD})?{_SPACE}({_WORD}{_SPACE}{_WORD})"


def _pieces(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``, each with the length of the piece of text
    before it and the words around that piece; a last entry without a match
    stands for the rest of the text."""
    pieces = F.transform(
        F.split(text, pattern, -1),
        lambda p: F.struct(
            F.length(p).alias("length"),
            F.lower(F.regexp_extract(p, _BEFORE, 1)).alias("before"),
            F.lower(F.regexp_extract(p, _AFTER, 1)).alias("next"),
        ),
    )
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), pieces.alias("piece"))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid() -> Column:
    """The rules of each format that a regular expression can't state."""
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    return (
        F.when(kind == "ip", parts)
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """Every match in ``docs`` (id, text): id, text_hash, kind, start, end,
    value and ``contexts``, the patterns around it. Kind ``word`` has all words
    with a digit or an @."""
    text = F.col("text")
    found = [
        F.struct(F.lit(kind).alias("kind"), F.when(text.contains(sign), _pieces(text, pattern)).alias("matches"))
        for kind, pattern, sign in (("email", EMAIL, "@"), ("ip", IP, "."), ("card", CARD, ""), ("phone", PHONE, "+"))
    ]
    found.append(F.struct(F.lit("word").alias("kind"), _pieces(text, WORD).alias("matches")))
    key = ["id", "text_hash", "kind"]
    rows = (
        docs.where(text.rlike("[0-9@]"))
        .select("id", F.xxhash64("text").alias("text_hash"), F.inline(F.array(*found)))
        .where(F.size("matches") > 1)
        .dropDuplicates(key)
        .select(*key, F.posexplode("matches").alias("at", "match"))
        .select(*key, "at", "match.value", "match.piece.*")
    )
    in_order = Window.partitionBy(*key).orderBy("at")
    end = F.sum(F.col("length") + F.coalesce(F.length("value"), F.lit(0))).over(in_order)
    placed = rows.withColumn("end", end.cast("int")).withColumn("after", F.lead("next").over(in_order))
    sides = F.array(
        F.when(F.col("before") != "", F.concat("before", F.lit(" _"))),
        F.when(F.col("after") != "", F.concat(F.lit("_ "), "after")),
    )
    return placed.where(F.col("value").isNotNull() & _valid()).select(
        *key, (F.col("end") - F.length("value")).alias("start"), "end", "value", F.array_compact(sides).alias("contexts")
    )


def _unknown(matches: DataFrame) -> DataFrame:
    """The words that no known format overlaps."""
    known = F.col("kind") != "word"
    text = Window.partitionBy("id", "text_hash").orderBy("start", "end")
    before = F.max(F.when(known, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(-1)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return matches.withColumn("free", free).where(~known & F.col("free")).drop("free")


def context_scores(edges: DataFrame) -> DataFrame:
    """Score the identifiers of a graph of contexts. ``edges`` has context,
    value and ``seed`` (whether the value has a known format). Returns value
    and score of the values without one that reach ``MIN_CONFIDENCE``."""
    edges = edges.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    # A context must hold enough accepted values and one more to discover anything.
    useful = edges.groupBy("context").agg(F.count("*").alias("n"), F.count_if(~F.col("seed")).alias("unknown"))
    useful = useful.where((F.col("n") > MIN_SEEDS) & (F.col("unknown") > 0)).select("context")
    edges = edges.join(useful, "context").checkpoint()
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        contexts = scored.groupBy("context").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count_if(F.col("score") > 0).alias("accepted")
        )
        trusted = contexts.where((F.col("accepted") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
        values = edges.where("NOT seed").join(trusted, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = edges.join(values, "value", "left").select("context", "value", "seed", score.alias("score")).checkpoint()
    return scored.where(~F.col("seed") & (F.col("score") > 0)).select("value", "score").distinct()


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each row with ``spans``: an array of kind, start and end, in
    the order of ``KINDS`` and then by start."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(quote(id_column)).alias("id"), F.col(quote(text)).alias("text"))
    matches = _matches(rows).checkpoint()
    unknown = _unknown(matches).where(F.col("value").rlike(CANDIDATE))
    known = matches.where("kind <> 'word'")
    edges = known.select("value", F.lit(True).alias("seed"), F.explode("contexts").alias("context")).unionByName(
        unknown.select("value", F.lit(False).alias("seed"), F.explode("contexts").alias("context"))
    )
    found = unknown.join(context_scores(edges), "value").withColumn("kind", F.lit("context"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    columns = ["id", "text_hash", "kind", "start", "end"]
    spans = (
        known.select(*columns)
        .unionByName(found.select(*columns))
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .select(F.col("id").alias("span_id"), "text_hash", "spans")
    )
    keyed = rows.select("id", F.xxhash64("text").alias("hash"))
    joined = keyed.join(spans, keyed["id"].eqNullSafe(spans["span_id"]) & (F.col("hash") == F.col("text_hash")), "left")
    kept = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return joined.select(F.col("id").alias(id_column), F.coalesce(kept, F.array()).alias("spans"))
