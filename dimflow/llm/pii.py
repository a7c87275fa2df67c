"""Personal data in texts: patterns, and words that give a person away by what they occur with.

E-mail addresses, IP addresses, card numbers and phone numbers are found by patterns.  Removing
them is not always enough: a rare name that the corpus shows again and again beside one address
still reveals it.  So the corpus tells how much each nearby word says about a protected entity,
as pointwise mutual information.  A word that gives at least a set share of the entity's own
information is removed along with it.

Everything here is an expression or a join that Spark evaluates itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.storage import written

KINDS = ("email", "ip", "card", "phone")
#: Quantifiers that end in a second plus never go back, which keeps long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters on either side of an entity whose words count as near it.
CONTEXT = 80
#: Different texts in which a word must stand beside an entity, and the share of the
#: entity's information that it may give at most.
LEAST_TEXTS = 3
MOST_DISCLOSED = 0.8
_WORD = r"\p{L}++"
_MARK = "\x01"
#: Pieces of a text that are taken at a time; even, so that each block starts beside a match.
BLOCK = 64
SPANS = "array<struct<start:int,kind:string,end:int,value:string>>"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern in text, leftmost first, as an array of structs like SPANS.

    Matches are wrapped in marks and the text is cut at these, so that every second piece is a
    match and the pieces' lengths give its place.  An array is copied whenever it grows, so the
    pieces are taken in blocks, each with places of its own, which are then moved to the text's.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), _MARK, "\x02")
    pieces = F.split(F.regexp_replace(plain, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")), _MARK, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state.at + F.length(piece)
        span = F.struct(
            state.at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece.alias("value")
        )
        found = F.when(state.hit, F.concat(state.found, F.array(span))).otherwise(state.found)
        return F.struct(end.alias("at"), (~state.hit).alias("hit"), found.alias("found"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block.found,
            lambda s: F.struct(
                (s.start + by).alias("start"), s.kind.alias("kind"), (s.end + by).alias("end"), s.value.alias("value")
            ),
        )

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(0)), lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + block.at))
        )
        return _once(ends, lambda at: F.flatten(F.transform(blocks, lambda block, i: moved(block, at[i]))))

    def located(cut: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(cut), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(cut, first, BLOCK), start, step))
        return F.when(F.size(cut) <= BLOCK, F.aggregate(cut, start, step, lambda state: state.found)).otherwise(
            _once(blocks, joined)
        )

    return _once(pieces, located)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_matches(text: Column, kind: str) -> Column:
    return F.filter(matches(text, kind, PATTERNS[kind]), lambda span: _valid(kind, span.value))


def pattern_spans(text: Column) -> Column:
    """The personal data that patterns find, by start and then kind; none in a null text."""
    found = [_valid_matches(text, kind) for kind in KINDS]
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])

    def order(a: Column, b: Column) -> Column:
        return F.when(a.start != b.start, a.start - b.start).otherwise(rank[a.kind] - rank[b.kind])

    return F.array_sort(F.concat(*found), order)


def _near_words(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, entity, word, start and end of the whole words beside each entity."""
    entities = docs.where(F.size("base") > 0).select("doc_id", "text_key", "text", F.explode("base").alias("e"))
    # One character more on the far side shows which words the context would cut in two.
    sides = F.array(
        F.struct(F.greatest(F.col("e.start") - CONTEXT - 1, F.lit(0)).alias("first"), F.col("e.start").alias("last")),
        F.struct(F.col("e.end").alias("first"), (F.col("e.end") + CONTEXT + 1).alias("last")),
    )
    sides = entities.select("doc_id", "text_key", "e", "text", F.explode(sides).alias("side")).withColumn(
        "beside", F.expr("substring(text, side.first + 1, side.last - side.first)")
    )
    words = sides.select(
        "doc_id", "text_key", "e", "side.first", F.explode(matches(F.col("beside"), "term", _WORD)).alias("w")
    )
    start, end = F.col("first") + F.col("w.start"), F.col("first") + F.col("w.end")
    return words.where((start >= F.col("e.start") - CONTEXT) & (end <= F.col("e.end") + CONTEXT)).select(
        "doc_id", "text_key", F.lower("e.value").alias("entity"), F.lower("w.value").alias("word"),
        start.alias("start"), end.alias("end"),
    )


def revealing_words(docs: DataFrame, near: DataFrame) -> DataFrame:
    """entity and word, for the words that tell more about an entity than MOST_DISCLOSED.

    With n different texts, a word in w of them, an entity in e and both side by side in b, the
    word discloses log(n b / (w e)) / log(n / e) of the entity's information.  Copies of a text
    count once in all four.
    """
    together = (
        near.groupBy("entity", "word").agg(F.count_distinct("text_key").alias("both"))
        .where(F.col("both") >= LEAST_TEXTS)
    )
    together = written(together, "together")
    texts = docs.select("text_key", "text").dropDuplicates(["text_key"])
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
    # Counted before the join, so that a frequent word is one row there.
    seen = words.groupBy("word").agg(F.count("*").alias("with_word"))
    entities = near.groupBy("entity").agg(F.count_distinct("text_key").alias("with_entity"))
    total = docs.agg(F.count_distinct("text_key").alias("texts"))
    # The total is one row.
    known = together.join(seen, "word").join(entities, "entity").join(F.broadcast(total))
    rare = F.log(F.col("texts") / F.col("with_entity"))
    shared = F.log(F.col("texts") * F.col("both") / (F.col("with_word") * F.col("with_entity")))
    return known.where((rare > 0) & (shared >= MOST_DISCLOSED * rare)).select("entity", "word")


def revealing_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and terms: the spans of words that reveal an entity beside them.

    docs has doc_id, text, text_key (a hash of the text) and base (its pattern spans).
    """
    near = written(_near_words(docs), "near")
    found = near.join(revealing_words(docs, near), ["entity", "word"])
    span = F.struct("start", F.lit("term").alias("kind"), "end", F.col("word").alias("value"))
    return found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(span)).alias("terms"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """docs with its pattern spans in base, and these and revealing words by start in spans.

    Rows stay as they are: repeated ids, null texts and other columns too.  A word that lies
    within a pattern's span has no span of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.withColumn("text_key", F.xxhash64(text)).withColumn("base", pattern_spans(text))
    slim = keyed.select("doc_id", text.alias("text"), "text_key", "base")
    terms = written(revealing_spans(slim), "terms")
    joined = keyed.alias("d").join(
        terms.alias("t"), F.expr("d.doc_id <=> t.doc_id and d.text_key = t.text_key"), "left"
    )
    apart = F.expr(
        "filter(coalesce(t.terms, array()), t -> not exists(base, b -> t.start < b.end and b.start < t.end))"
    )
    return joined.select("d.*", apart.alias("own_terms")).withColumn(
        "spans", F.array_sort(F.concat("base", "own_terms"), lambda a, b: a.start - b.start)
    ).drop("own_terms", "text_key")


def sanitised(docs: DataFrame) -> DataFrame:
    """docs with each span of personal data in text replaced by its kind, such as [EMAIL]."""
    columns = [F.col(c) for c in docs.columns if c != "text"]
    cut = F.expr(
        """aggregate(spans, struct('' as done, 0 as at), (state, s) -> struct(
            if(s.start < state.at, state.done, concat(
                state.done, substring(text, state.at + 1, s.start - state.at), '[', upper(s.kind), ']')) as done,
            greatest(state.at, s.end) as at), state -> concat(state.done, substring(text, state.at + 1)))"""
    )
    clean = F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))
    return personal_spans(docs).select(*columns, clean.alias("text")).select(docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, counts by pattern, a digest of the pattern spans, and all spans of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return personal_spans(docs).select(
        "doc_id",
        *counts,
        F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
