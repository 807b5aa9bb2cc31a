"""Personal data in texts: exact patterns, widened by contexts learned from what they find.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and
checked (address parts, Luhn digit, number of digits). These seeds then teach lexical
patterns: a word directly before an identifier. Patterns and the values seen after them form
a graph. A pattern scores by the share of all its occurrences in the corpus that are followed
by a known value; values of a fitting shape after a high-scoring pattern become known too,
wherever they stand, and may lift further patterns in the next iteration, until one finds no
new value. A word like "the" never scores high, "Phone:" does.

Texts are read twice (once for identifiers, once to count the patterns' words) and never
shuffled; the tables in between hold one row per identifier-like string.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingsmith.llm.sized_joins import BROADCAST_ROWS
from pingsmith.session import work_root

KINDS = ("email", "ip", "card", "phone")

_SPACE = r"\x20\x09-\x0D"
_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive repeats, and starts only at the beginning of a run (or where the last match
# ended), keep matching linear on very long runs; the leftmost matches stay the same.
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Strings shaped like an identifier that the exact patterns may have missed.
_LOOSE = (
    r"(?<![A-Za-z0-9@._%+-])(?:\(?[0-9][0-9\x20().-]{5,40}[0-9]|[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{2,63})(?![A-Za-z0-9@])"
)
# (kind, pattern, a cheap test that a text may hold it)
_SEARCHES = (
    ("email", _EMAIL, "@"),
    ("ip", _IP, r"[0-9]\.[0-9]"),
    ("card", _CARD, "[0-9]{2}|[0-9][ -][0-9]"),
    ("phone", _PHONE, r"\+[0-9]"),
    ("loose", _LOOSE, r"[0-9][0-9\x20().-]{5}|@"),
)

MIN_VALUES = 3  # different known values that a pattern must have been seen with
MIN_CONFIDENCE = 0.5  # share of a pattern's occurrences followed by a known value
BROADCAST_SPANS = 100_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    n = F.length(_digits(value))
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"))
        .when(kind == "card", n.between(14, 19) & F.call_function("luhn_check", _digits(value)))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(F.lit(False))
    )


def _fits(kind: Column, value: Column) -> Column:
    """Whether an identifier-like string may be a value of the kind."""
    n = F.length(_digits(value))
    return (
        F.when(kind == "email", F.contains(value, F.lit("@")))
        .when(F.contains(value, F.lit("@")), F.lit(False))
        .when(kind == "phone", n.between(7, 15))
        .when(kind == "card", n >= 12)
        .otherwise(F.lit(False))
    )


def _last_word(text: Column) -> Column:
    """The last word of a text, whatever its length; mostly a look at the text's end is enough."""
    end = F.right(text, F.lit(48))
    whole = rf"[{_SPACE}]([^{_SPACE}]+)[{_SPACE}]*$"
    backwards = F.regexp_extract(F.reverse(text), rf"^[{_SPACE}]*([^{_SPACE}]+)", 1)
    return F.when(end.rlike(whole), F.regexp_extract(end, whole, 1)).otherwise(F.reverse(backwards))


def _search(docs: DataFrame) -> DataFrame:
    """``docs`` (row, id, text) with ``found``: every match of every search with the text's gaps between them."""
    for kind, pattern, hint in _SEARCHES:
        likely = F.col("text").rlike(hint)
        docs = docs.withColumn(f"_gaps_{kind}", F.when(likely, F.split("text", pattern, -1))).withColumn(
            f"_hits_{kind}", F.when(likely, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        )

    def listed(kind: str) -> Column:
        pairs = F.arrays_zip(f"_gaps_{kind}", f"_hits_{kind}")
        one = lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(pair[f"_gaps_{kind}"]).alias("gap"),
            _last_word(pair[f"_gaps_{kind}"]).alias("context"),
            pair[f"_hits_{kind}"].alias("value"),
        )
        known = F.size(f"_hits_{kind}") > 0
        empty = F.array().cast("array<struct<kind:string,number:int,gap:int,context:string,value:string>>")
        return F.coalesce(F.when(known, F.transform(pairs, one)), empty)

    return docs.select("row", "id", F.concat(*(listed(kind) for kind, _, _ in _SEARCHES)).alias("found"))


def _spans(found: DataFrame) -> DataFrame:
    """(row, kind, start, end, context, value) of every match, in characters, ``end`` exclusive."""
    hits = found.select("row", F.inline("found")).where("value IS NOT NULL")
    before = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("value")
    return hits.withColumn("end", F.sum(F.col("gap") + size).over(before)).select(
        "row", "kind", (F.col("end") - size).alias("start"), "end", "context", "value"
    )


def _apart(spans: DataFrame) -> DataFrame:
    """The loose matches that touch no checked span of their text, and all checked spans."""
    checked = F.col("kind") != "loose"
    here = Window.partitionBy("row").orderBy("start")
    earlier = F.max(F.when(checked, F.col("end"))).over(here.rangeBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(checked, F.col("start"))).over(here.rangeBetween(0, Window.unboundedFollowing))
    marked = spans.withColumn("_earlier", earlier).withColumn("_later", later)
    clear = (F.coalesce("_earlier", F.lit(0)) <= F.col("start")) & (F.coalesce("_later", F.col("end")) >= F.col("end"))
    return marked.where(checked | clear).drop("_earlier", "_later")


def _occurrences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(context, occurrences): how often each of ``words`` stands in the corpus."""
    said = docs.select(F.explode(F.split("text", rf"[{_SPACE}]+")).alias("context"))
    count = lambda rows: rows.groupBy("context").agg(F.count(F.lit(1)).alias("occurrences"))
    if words.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return count(said.join(F.broadcast(words), "context"))
    # Counted first, so that a frequent word is shuffled once per task and not once per occurrence.
    return count(said).join(words, "context")


def _discovered(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Loose matches that high-confidence patterns show to be personal data, with their kind."""
    loose = spans.where("kind = 'loose'").select("row", "start", "end", "context", "value")
    known = spans.where("kind != 'loose'").select("kind", "context", "value")
    # Only a word seen with several known values, or before a loose match, can become a pattern.
    candidates = loose.select("context").where("context != ''").distinct()
    counts = _occurrences(docs, candidates).checkpoint()
    checked, size = known, 0
    values = loose.select("value", F.struct(F.lit(0).alias("round"), F.lit("").alias("kind")).alias("first")).limit(0)
    # Known values stay known with their first kind, so the loop ends: there are only so many loose values.
    for i in count(1):
        seen = known.groupBy("kind", "context").agg(
            F.count(F.lit(1)).alias("hits"), F.count_distinct("value").alias("values")
        )
        patterns = (
            seen.join(counts, "context")
            .where((F.col("values") >= MIN_VALUES) & (F.col("hits") >= MIN_CONFIDENCE * F.col("occurrences")))
            .groupBy("context")
            .agg(F.max_by("kind", F.struct("hits", "kind")).alias("kind"))
        )
        matched = loose.join(patterns, "context").where(_fits(F.col("kind"), F.col("value")))
        found = matched.select("value", F.struct(F.lit(i).alias("round"), "kind").alias("first"))
        values = values.unionByName(found).groupBy("value").agg(F.min("first").alias("first")).checkpoint()
        discovered = loose.join(values, "value").select("row", "start", "end", "context", "value", F.col("first.kind").alias("kind"))
        before, size = size, values.count()
        if size == before:
            return discovered
        known = checked.unionByName(discovered.select("kind", "context", "value"))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_hash, base, more) for every row of ``docs``.

    ``base`` lists the checked matches and ``more`` the discovered ones as structs of start, end
    (characters, end exclusive) and kind, by start and then kind as listed in ``KINDS``. Discovered
    numbers have up to 42 characters, discovered addresses up to 64 before and 63 after the @, as
    mail systems allow. A null or empty text has none.
    Rows that repeat an id each have a row here; other columns are ignored.
    """
    work_root(docs.sparkSession)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    found = _search(texts).checkpoint()
    spans = _spans(found)
    spans = _apart(spans.where((F.col("kind") == "loose") | _valid(F.col("kind"), F.col("value")))).checkpoint()
    more = _discovered(texts, spans)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    every = (
        found.select("row", "id", F.lit(None).cast("boolean").alias("_new"), F.lit(None).cast("struct<start:bigint,rank:int,end:bigint,kind:string>").alias("_span"))
        .unionByName(spans.where("kind != 'loose'").select("row", F.lit(None).cast(found.schema["id"].dataType).alias("id"), F.lit(False).alias("_new"), span.alias("_span")))
        .unionByName(more.select("row", F.lit(None).cast(found.schema["id"].dataType).alias("id"), F.lit(True).alias("_new"), span.alias("_span")))
    )
    return (
        every.groupBy("row")
        .agg(
            F.max("id").alias("id"),
            F.sort_array(F.collect_list(F.when(~F.col("_new"), F.col("_span")))).alias("base"),
            F.sort_array(F.collect_list(F.when(F.col("_new"), F.col("_span")))).alias("more"),
        )
        .select(F.col("id.id").alias(id_column), F.col("id.text_hash").alias("text_hash"), "base", "more")
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in its text replaced by its kind, like ``<EMAIL>``.

    Where spans overlap, the first one names the replacement and all of them go. Texts without
    personal data, null ones included, stay as they are.
    """
    spans = personal_spans(docs, id_column, text_column)
    every = F.sort_array(F.concat("base", "more"))
    found = spans.select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash"), every.alias("_spans"))
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"]).checkpoint()
    # Whole rows travel as one column, so that no name of theirs can clash.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.col(f"row.`{text_column}`")
    done = lambda i: F.when(i > 0, F.array_max(F.slice(F.col("_spans.end"), F.lit(1), i))).otherwise(F.lit(0))

    def replaced(span: Column, i: Column) -> Column:
        kept = F.substring(text, (done(i) + 1).cast("int"), (span["start"] - done(i)).cast("int"))
        return F.when(span["start"] >= done(i), F.concat(kept, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")

    rest = F.substring(text, (F.array_max("_spans.end") + 1).cast("int"), F.length(text))
    new_text = F.coalesce(F.concat(F.array_join(F.transform("_spans", replaced), ""), rest), text)
    same = F.col(f"row.`{id_column}`").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    few = (found.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= BROADCAST_SPANS
    joined = packed.join(F.broadcast(found) if few else found, same, "left")
    return joined.select(*(new_text.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind, a checksum of the checked spans, and all spans."""
    found = personal_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("base", "more"))).alias("spans"),
    )
