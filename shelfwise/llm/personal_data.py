"""Personal data in texts: fixed formats first, then what stands in the same contexts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts
from shelfwise.session import materialize

#: Kinds in the order in which spans with the same start are listed.  The
#: expressions never try a second start within a run that has failed, so long
#: runs take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a search to be worth while.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A word with a digit or @.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
#: A number written as several words, like (555) 010-9999.
GROUPED = (
    r"(?:\+|(?<![().0-9+-])[().-]*+)[0-9](?:[().-]*+[0-9])*+\)?+"
    r"(?:\x20[\x20().-]*+[0-9](?:[().-]*+[0-9])*+\)?+)++"
)
LAST_WORD = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+\z"
COUNTRY_CODE = r"^\+[0-9]{1,3}[\x20.-]++(?=[(0-9])"
SPAN = "struct<start:int,end:int,text:string>"
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once for an expression that needs it several times."""
    return F.get(F.transform(F.array(value), use), 0)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def running_totals(numbers: Column) -> Column:
    """Sums up to each element, by way of the sums of blocks, so that long arrays take little time."""

    def by_blocks(known: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(known) - 1) / BLOCK).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(known, b * BLOCK + 1, F.lit(BLOCK))))

        def up_to(sums: Column) -> Column:
            def at(_: Column, i: Column) -> Column:
                block = F.floor(i / BLOCK).cast("int")
                return total(F.slice(sums, F.lit(1), block)) + total(F.slice(known, block * BLOCK + 1, i % BLOCK + 1))

            return F.transform(known, at)

        return F.when(F.size(known) > 0, let(sums, up_to)).otherwise(known)

    return let(numbers, by_blocks)


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their start and end in code points.

    The text between matches gives the distances, which add up to the places.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("text"), (F.length(g) + F.length(m)).alias("step")))
    steps = F.filter(steps, lambda s: s["text"].isNotNull())

    def placed(steps: Column) -> Column:
        ends = running_totals(F.transform(steps, lambda s: s["step"]))
        return F.zip_with(
            steps,
            ends,
            lambda s, e: F.struct((e - F.length(s["text"])).alias("start"), e.alias("end"), s["text"].alias("text")),
        )

    return let(steps, placed)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substr(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return total(F.transform(F.sequence(F.lit(1), F.length(number)), value)) % 10 == 0


def is_valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return let(digits(text), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))
    return F.length(digits(text)).between(10, 15) if kind == "phone" else F.lit(True)


def spans_of_kind(text: Column, number: int, kind: str, pattern: str) -> Column:
    likely = F.contains(text, F.lit(HINTS[kind])) & (F.lit(kind == "email") | text.rlike("[0-9]"))
    found = F.when(likely, spans(text, pattern)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return F.transform(
        F.filter(found, lambda s: is_valid(kind, s["text"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")),
    )


def base_spans(text: Column) -> Column:
    """Spans of all kinds: start, kind (its place in FORMATS) and end, in that order."""
    return F.array_sort(F.concat(*(spans_of_kind(text, n, *known) for n, known in enumerate(FORMATS.items()))))


def shape(word: Column) -> Column:
    """What a word looks like: @ for all that hold one, else its digits as 9, letters as a, and signs but for plus."""
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(word, r"\+", ""), "[A-Za-z]+", "a"), "[0-9]+", "9")
    return F.when(F.contains(word, F.lit("@")), "@").otherwise(plain)


def in_context(text: Column, pattern: str, grouped: bool) -> Column:
    """All matches of a pattern, without the signs after them, and the word before each, however far away."""
    before = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    lefts = F.zip_with(before, F.split(text, pattern, -1), lambda m, gap: F.regexp_extract(F.concat(m, gap), LAST_WORD, 1))
    words = F.zip_with(
        spans(text, pattern),
        lefts,
        lambda s, left: F.struct(
            s["start"].alias("start"),
            s["end"].alias("stop"),
            F.regexp_replace(s["text"], "[^A-Za-z0-9]+$", "").alias("word"),
            left.alias("left"),
            F.lit(grouped).alias("grouped"),
        ),
    )
    return F.filter(words, lambda w: (F.length(w["word"]) > 3) & (w["left"] != ""))


def confident_patterns(seen: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Patterns whose words are mostly personal data of one kind: columns pattern, kind, sure.

    ``seen`` has a row per word in context: pattern, word, and kind for
    words found by their format, which are the seeds.  Each round scores
    a pattern by how sure its distinct words are, then a word by its best
    pattern.
    """
    edges = materialize(seen.groupBy("pattern", "word").agg(F.min("kind").alias("kind")), "contexts")
    seeds = edges.filter("kind IS NOT NULL").groupBy("word", "kind").agg(F.lit(1.0).alias("belief"))
    sizes = materialize(edges.groupBy("pattern").agg(F.count("*").alias("words")).filter(F.col("words") >= support), "contexts")
    beliefs = seeds = materialize(seeds, "contexts")
    pairs = edges.select("pattern", "word")
    for turn in range(rounds):
        scored = pairs.join(beliefs, "word").groupBy("pattern", "kind").agg(F.sum("belief").alias("sum"))
        scored = scored.join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("words") + 1)).alias("sure"))
        patterns = materialize(scored.filter(F.col("sure") >= confidence), "contexts")
        if turn + 1 < rounds:
            learnt = pairs.join(patterns, "pattern").select("word", "kind", F.col("sure").alias("belief"))
            beliefs = learnt.unionByName(seeds).groupBy("word", "kind").agg(F.max("belief").alias("belief"))
            beliefs = materialize(beliefs, "contexts")
    return patterns.groupBy("pattern").agg(F.max_by("kind", F.struct("sure", -F.col("kind"))).alias("kind"))


def personal_data(
    docs: DataFrame,
    rounds: int = 3,
    confidence: float = 0.8,
    support: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Finds e-mail and IP addresses, card and phone numbers, and identifiers in the same contexts.

    A pattern is the word before an identifier with the identifier's shape.
    Identifiers are words or numbers of several words; a number with a country
    code stands for its shape without the code too.
    Known formats seed the patterns; patterns seen with at least ``support``
    different words and sure enough then mark words that no format covers.

    Returns one row per input row: doc_id, base and all_spans, arrays of
    start, kind (place in FORMATS) and end in code points, end exclusive.
    Null texts have none.  Rows that repeat an id and its text get equal results.
    """
    texts = whole_texts(docs, id_col, text_col)
    likely = F.col("text").rlike("[0-9@]")
    words = F.concat(in_context(F.col("text"), IDENTIFIER, False), in_context(F.col("text"), GROUPED, True))
    found = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        base_spans(F.col("text")).alias("base"),
        F.when(likely, words).alias("words"),
    )
    found = materialize(found, "personal")

    word = found.filter("size(words) > 0").select("doc_id", "text_key", "base", F.explode("words").alias("w"))
    end = F.col("w.start") + F.length("w.word")
    overlap = F.filter("base", lambda s: (s["start"] < end) & (s["end"] > F.col("w.start")))
    word = word.select("doc_id", "text_key", "w.*", end.alias("end"), F.get(overlap, F.lit(0)).alias("known"))
    # A known span is seen once: in its word, or as the grouped number that it covers but for an opening bracket.
    covers = (F.col("known.start") <= F.col("start") + 1) & (F.col("known.end") >= F.col("end"))
    inside = (F.col("known.start") >= F.col("start")) & (F.col("known.end") <= F.col("stop"))
    word = word.filter(F.col("known").isNull() | F.when(F.col("grouped"), covers).otherwise(inside))
    forms = F.array_distinct(F.array("word", F.regexp_replace("word", COUNTRY_CODE, "")))
    patterns = F.transform(forms, lambda form: F.concat_ws(" ", F.lower("left"), shape(form)))
    seen = word.select("doc_id", "text_key", F.explode(patterns).alias("pattern"), "word", "start", "end", "known.kind")
    seen = materialize(seen, "contexts")
    patterns = materialize(confident_patterns(seen, rounds, confidence, support), "contexts")
    new = seen.filter("kind IS NULL").drop("kind").join(patterns, "pattern")
    # Parts of a longer find are left out.
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    new = new.withColumn("reached", F.max("end").over(earlier)).filter("reached IS NULL OR end > reached")
    new = new.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    new = materialize(new.withColumnsRenamed({"doc_id": "new_id", "text_key": "new_key"}), "personal")
    same = found.doc_id.eqNullSafe(new.new_id) & (found.text_key == new.new_key)
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return found.join(new, same, "left").select("doc_id", "base", every.alias("all_spans"))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, FORMATS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def span_count(found: Column, kind: str) -> Column:
    number = list(FORMATS).index(kind)
    return F.size(F.filter(found, lambda s: s["kind"] == number)).cast("long")
