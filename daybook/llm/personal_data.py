"""Find personal data by format, and more of it by the contexts it appears in.

Addresses and numbers with a known format are found first. The words before them
and their general shape make patterns; other identifiers found behind the same
patterns are scored with them in turns until the scores settle, and those behind
patterns that almost always precede personal data are reported too. All of it is DataFrame and SQL
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.staging import staged

SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string,context:string>>"

#: Matches placed in one go. What an aggregation over an array has found is copied at each step.
PLACED_TOGETHER = 200
#: Of longer words, the last characters count.
WORD_CHARS = 60

# Where a match may begin in a run of characters: at its first one, or behind the last match. Any
# later place would match the same, but trying each makes long runs slow.
FIRST_OF = r"(?:\G|(?<![{0}]))[{0}]++"

#: Formats and what a match must fulfil, in the order of their rank.
FORMATS = {
    "email": (FIRST_OF.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda v: F.lit(True)),
    "ip": (FIRST_OF.format("0-9") + r"(?:\.[0-9]++){3}",
           lambda v: F.forall(F.split(v, r"\."), lambda part: part.rlike(
               "^0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11,}+",
             lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
}
#: Anything that could be an identifier: a word with a digit, and groups of digits behind it.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+(?:\x20[(]?[0-9][0-9().-]*+)*+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(spans: Column, test) -> Column:
    return F.filter(spans, lambda span: test(span["value"]))


def _spans(text: Column, rank: int, kind: str, pattern: str) -> Column:
    """All matches with their places and the two words before them, from the text between them."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPANS)

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["gap"])
        end = (begin + F.char_length(pair["match"])).alias("end")
        before = _last_words(F.concat(done["before"], _end_of(pair["gap"])))
        context = F.lower(F.regexp_extract(before, r"^(\S+ \S+) \S*$", 1))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end, pair["match"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"),
                        F.concat(before, pair["match"]).alias("before"))

    def placed(pairs: Column) -> Column:
        def part(number: Column) -> Column:
            return F.slice(pairs, number * PLACED_TOGETHER + 1, F.lit(PLACED_TOGETHER))

        def length(number: Column) -> Column:
            return F.aggregate(part(number), F.lit(0), lambda n, pair: n + F.char_length(pair["gap"]) + F.char_length(pair["match"]))

        def text_before(number: Column) -> Column:
            earlier = F.when(number > 0, part(F.greatest(number - 1, F.lit(0))))
            return F.coalesce(_last_words(F.array_join(F.transform(
                earlier, lambda pair: F.concat(_end_of(pair["gap"]), pair["match"])), "")), F.lit(""))

        numbers = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / PLACED_TOGETHER).cast("int"))
        parts = F.aggregate(
            numbers, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<number:int,at:int>>").alias("parts")),
            lambda done, number: F.struct(
                (done["at"] + length(number)).alias("at"),
                F.concat(done["parts"], F.array(F.struct(number.alias("number"), done["at"].alias("at")))).alias("parts")),
            lambda done: done["parts"])
        return F.flatten(F.transform(parts, lambda one: F.aggregate(
            part(one["number"]), F.struct(one["at"].alias("at"), none.alias("found"), text_before(one["number"]).alias("before")),
            add, lambda done: done["found"])))

    # The gap behind the last match is left out.
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(F.size(matches) > 0, F.transform(F.array(pairs), placed)[0]).otherwise(none)


def _end_of(gap: Column) -> Column:
    """As much of the end of a text as holds its last words; all of it if these are very long."""
    end = F.right(gap, F.lit(4 * WORD_CHARS))
    return F.when(end.rlike(r"\s\S+\s+\S+\s+\S*$"), end).otherwise(gap)


def _last_words(text: Column) -> Column:
    """The last two words, and behind a space what follows them without one."""
    last = F.substring_index(F.regexp_replace(text, r"\s+", " "), " ", -3)
    return F.array_join(F.transform(F.split(last, " "), lambda word: F.right(word, F.lit(WORD_CHARS))), " ")


def find_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
                       least_known: int = 5, confidence: float = 0.9) -> DataFrame:
    """The columns ``keep`` of each document and its ``personal`` data.

    ``personal`` lists start, rank, kind and end of each span by start, then by
    kind; places count characters and ends are exclusive. Spans of one kind do
    not overlap. The kind ``context`` marks identifiers without a known format
    that follow a pattern with a score of ``confidence`` and at least ``least_known``
    different values that are known or were revealed by other patterns in an earlier
    turn. Null and empty texts have no spans.
    Repeated rows stay, and an empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[_valid(_spans(value, rank, kind, pattern), test)
                       for rank, (kind, (pattern, test)) in enumerate(FORMATS.items())])
    mentions = staged(docs.select(
        F.monotonically_increasing_id().alias("_row"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)],
        known.alias("known"), _spans(value, len(FORMATS), "context", IDENTIFIER).alias("others")),
        "personal")
    is_known = F.col("span.rank") < len(FORMATS)
    listed = (_apart(mentions.select("_row", F.explode(F.concat("known", "others")).alias("span")), is_known)
              .filter("span.context <> ''")
              .select("_row", "span", F.col("span.value").alias("value"), is_known.alias("is_known"), F.inline(_patterns())))
    patterns = _trusted_patterns(listed, least_known, confidence)
    found = (listed.filter("not is_known and reveals").join(patterns, "pattern", "left_semi")
             .groupBy("_row").agg(F.collect_set("span").alias("more")))
    spans = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(SPANS))))
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                  s["kind"].alias("kind"), s["end"].alias("end")))
    return mentions.join(staged(found, "personal"), "_row", "left").select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], spans.alias("personal"))


def _apart(spans: DataFrame, is_known: Column) -> DataFrame:
    """The known spans, and the others that no known span of their text overlaps."""
    forwards, backwards = (Window.partitionBy("_row").orderBy(order) for order in ("span.start", F.desc("span.start")))
    begun = F.max(F.when(is_known, F.col("span.end"))).over(forwards)
    coming = F.min(F.when(is_known, F.col("span.start"))).over(backwards)
    overlapped = F.coalesce(begun > F.col("span.start"), F.lit(False)) | F.coalesce(coming < F.col("span.end"), F.lit(False))
    return spans.withColumn("overlapped", overlapped).filter(is_known | ~F.col("overlapped")).drop("overlapped")


def _patterns() -> Column:
    """The two words before a span, with and without its shape: address, number or mixed code.

    Numbers and addresses among the words count as alike. No known format has the
    shape of a code, so codes are what the words alone reveal.
    """
    value = F.col("span.value")
    shape = (F.when(value.contains("@"), "address").when(value.rlike("[A-Za-z]"), "code")
             .otherwise("number"))
    words = F.regexp_replace(F.regexp_replace("span.context", r"\S*[0-9@]\S*", "#"), r"\s+", " ")
    shaped = F.concat_ws(" ", words, F.concat(F.lit("<"), shape, F.lit(">")))
    return F.array(F.struct(shaped.alias("pattern"), F.lit(True).alias("reveals")),
                   F.struct(words.alias("pattern"), (shape == "code").alias("reveals")))


def _trusted_patterns(listed: DataFrame, least_known: int, confidence: float) -> DataFrame:
    """Score patterns by their values and values by their patterns, in turns.

    Known values score 1. A pattern scores the mean of its distinct values, and an
    unknown value as much as the best pattern that can reveal it. Patterns need
    enough values that are known or reached ``confidence`` in the turn before. Scores
    only rise; the turns end with the first one that adds no such value and trusts no
    further pattern.
    """
    graph = staged(listed.groupBy("pattern", "value").agg(
        F.max("is_known").alias("is_known"), F.max("reveals").alias("reveals")), "personal")
    scored, settled = graph.withColumn("score", F.col("is_known").cast("double")), None
    while True:
        patterns = staged(scored.groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count_if(F.col("score") >= confidence).alias("accepted"))
            .filter(F.col("accepted") >= least_known), "personal")
        before, settled = settled, patterns.agg(F.sum("accepted"), F.count_if(F.col("trust") >= confidence)).first()
        if settled == before:
            return patterns.filter(F.col("trust") >= confidence).select("pattern")
        values = staged(graph.filter("not is_known and reveals").join(patterns, "pattern")
                        .groupBy("value").agg(F.max("trust").alias("trust")), "personal")
        scored = graph.join(values, "value", "left").withColumn(
            "score", F.when(F.col("is_known"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))))
