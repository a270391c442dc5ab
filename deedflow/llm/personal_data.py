"""Personal data: fixed formats, and identifiers found through their context.

E-mail addresses, IP addresses, card numbers, phone numbers and secrets given a
name (as in ``token = "..."``) have formats that patterns can find.  These finds
are seeds.  The one or two words before a seed are a lexical pattern; patterns
and the values that follow them form a graph that is scored in rounds.  A
pattern is as good as the share of its occurrences in all texts that precede
known values.  Good patterns make the values after them known, which may score
further patterns, until a round adds none.  They then mark values that no
fixed format covers.

Everything is column expressions; positions count code points.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .expressions import let

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]
# Every name of a secret holds one of these.
SECRET_WORDS = ["token", "secret", "passw", "key"]
# A name that is given a secret, with the sign and the quote before the value.
SECRET_NAME = r"(?:token|secret|passwd|password|api[_-]?key|access[_-]?key)[\"']?\x20{0,2}[=:]\x20{0,2}[\"']?"
# Written so that no text makes them slow: each starts where a run of its
# characters starts (or where the last match ended) and never gives back.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?i)(?<![A-Z0-9+/_-])(?=[A-Z+/_-]*+[0-9])(?<={SECRET_NAME})[A-Z0-9+/_-]{{16,}}+={{0,2}}",
}
LEAST_SCORE = 0.5
LEAST_SEEDS = 3
# A pattern holds a word of letters, a learned value four letters or digits.
WORDED = r"\p{L}\p{L}"
LEAST_VALUE = r"(?:[^A-Za-z0-9]*+[A-Za-z0-9]){4}"
FOUND = "array<struct<kind:int,start:int,end:int,value:string>>"


def format_spans(text: Column, kind: int) -> Column:
    """Every leftmost match of a kind's format, as (kind, start, end, value)."""
    pattern = FORMATS[KINDS[kind]]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between matches gives their positions.
    between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        first = done["at"] + pair["gap"]
        last = first + F.length(pair["value"])
        found = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), pair["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    pairs = let(between, lambda gaps: F.transform(matches, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("value"))))
    return F.aggregate(pairs, start, step, lambda done: done["found"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(d.cast("int"), lambda n: F.when(i % 2 == 1, doubled(n)).otherwise(n)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: int, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if KINDS[kind] == "ip":
        return F.forall(F.split(value, r"\."), lambda p: let(F.ltrim(p, F.lit("0")), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if KINDS[kind] == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if KINDS[kind] == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _valid_spans(text: Column, kind: int) -> Column:
    return F.filter(format_spans(text, kind), lambda s: _valid(kind, s["value"]))


def known_spans(text: Column) -> Column:
    """All valid matches of all kinds, by kind and then start."""
    none = F.array().cast(FOUND)
    per_kind = []
    for kind, name in enumerate(KINDS):
        marker = {"email": text.contains("@"), "phone": text.contains("+"), "secret": let(F.lower(text), lambda t: reduce(or_, map(t.contains, SECRET_WORDS)))}.get(name, text.rlike("[0-9]"))
        per_kind.append(F.when(marker, _valid_spans(text, kind)).otherwise(none))
    return F.concat(*per_kind)


def _pieces(text: Column) -> Column:
    """The text cut at each white-space character, so that lengths still add up."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ", -1)


def other_values(text: Column, known: Column) -> Column:
    """Words with a digit or @ that no known span touches, as (kind -1, start, end, value)."""
    even = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    places = F.filter(F.transform(_pieces(text), lambda w, i: F.when(w.rlike("[0-9@]"), F.struct(i.alias("i"), w.alias("w")))), lambda x: x.isNotNull())

    def span(x: Column) -> Column:
        before = F.length(F.call_function("substring_index", even, F.lit(" "), x["i"])) + F.when(x["i"] > 0, 1).otherwise(0)
        value = F.regexp_replace(x["w"], r"^[\"'(\[<]+|[\"')\]>.,;:!?]+$", "")
        return let(before + F.instr(x["w"], value) - 1, lambda start: F.struct(
            F.lit(-1).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))

    return F.filter(F.transform(places, span), lambda s: s["value"].rlike(LEAST_VALUE) & ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def patterns_before(before: Column) -> Column:
    """The last word, and the last two, of a text cut off where a value starts; the value's own word is left out."""
    two = F.regexp_replace(F.substring_index(before, " ", -3), "[^ ]*$", "")
    return F.array_distinct(F.transform(F.array(F.substring_index(two, " ", -2), two), F.lower))


def find_known(docs: DataFrame) -> DataFrame:
    """Per document: known spans, and other values, each with its word's position and the patterns before it."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"), let(text, known_spans).alias("known"))
    with_other = read.withColumn("other", F.when(F.col("text").rlike("[0-9@]"), let(
        F.col("known"), lambda known: other_values(F.col("text"), known))).otherwise(F.array().cast(FOUND)))
    even = with_other.withColumn("text", F.regexp_replace("text", r"[\x09-\x0D]", " "))

    def mention(s: Column) -> Column:
        return let(F.substring(F.col("text"), F.lit(1), s["start"]), lambda before: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            (s["start"] - F.length(F.substring_index(before, " ", -1))).alias("word_at"), patterns_before(before).alias("patterns")))

    return even.select("doc_id", "text_key", F.transform("known", mention).alias("known"), F.transform("other", mention).alias("other"))


def count_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total): how often each pattern precedes a word in all texts."""
    pieces = docs.where(F.col("text").isNotNull()).select(_pieces(F.lower("text")).alias("last"))
    followed = pieces.select(F.slice("last", F.lit(1), F.size("last") - 1).alias("last"))
    words = followed.select(F.inline(F.arrays_zip("last", F.concat(F.array(F.lit(None).cast("string")), "last").alias("first")))).toDF("last", "first")
    # Only words that end a pattern go on.
    words = words.join(patterns.select(F.element_at(F.split("pattern", " ", -1), -2).alias("last")).distinct(), "last")
    one = F.concat("last", F.lit(" "))
    each = words.select(F.explode(F.array_compact(F.array(one, F.concat("first", F.lit(" "), one)))).alias("pattern"))
    return each.join(patterns, "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("total"))


def learn_patterns(docs: DataFrame, found: DataFrame, out_dir: str) -> DataFrame:
    """(kind, pattern, score) of the patterns that mark values of a kind.

    A pattern must precede at least three different known values, which must
    follow at least half of its occurrences.  Known values only grow, so the
    rounds end when none adds a further value.
    """
    spark = docs.sparkSession
    # Of several values of a kind in one word only the first follows the pattern.
    first = F.filter("known", lambda m, i: (i == 0) | ~let(
        F.get("known", i - 1), lambda before: (before["kind"] == m["kind"]) & (before["word_at"] == m["word_at"])))
    mentions = found.select(F.explode(F.concat(first, "other")).alias("m")).select(
        "m.kind", "m.value", F.explode("m.patterns").alias("pattern")).where(F.col("pattern").rlike(WORDED))
    mentions = write(mentions.groupBy("kind", "value", "pattern").agg(F.count(F.lit(1)).alias("times")), f"{out_dir}/mentions")
    seeds, others = mentions.where("kind >= 0"), mentions.where("kind < 0").drop("kind")
    totals = spark.createDataFrame([], "pattern string, total long")
    known, learned, turn = seeds, 0, 0
    while True:
        support = known.groupBy("kind", "pattern").agg(F.sum("times").alias("known"), F.count(F.lit(1)).alias("values"))
        support = write(support.where(F.col("values") >= LEAST_SEEDS), f"{out_dir}/support_{turn}")
        new = write(support.select("pattern").distinct().join(totals, "pattern", "left_anti"), f"{out_dir}/new_{turn}")
        if not new.isEmpty():
            totals = totals.unionByName(write(count_patterns(docs, new), f"{out_dir}/totals_{turn}"))
        accepted = support.join(totals, "pattern").withColumn("score", F.col("known") / F.col("total")).where(F.col("score") >= LEAST_SCORE)
        accepted = write(accepted.select("kind", "pattern", "score"), f"{out_dir}/accepted_{turn}")
        values = write(others.join(accepted, "pattern").select("kind", "value").distinct(), f"{out_dir}/values_{turn}")
        count = values.count()
        if count == learned:
            return accepted
        known = seeds.unionByName(others.join(values, "value").select(*seeds.columns))
        learned, turn = count, turn + 1


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, out_dir: str) -> DataFrame:
    """One row per document: counts and digest of the base kinds' formats, and all spans found.

    Spans read ``kind:start:end`` in code points, end exclusive, by kind and
    start.  A value that several patterns mark takes the kind of the best one.
    A null or empty text has no spans; repeated rows are judged alike.
    """
    found = write(find_known(docs), f"{out_dir}/found")
    accepted = learn_patterns(docs, found, out_dir)
    marked = found.select("doc_id", "text_key", F.explode("other").alias("m")).select(
        "doc_id", "text_key", "m.start", "m.end", F.explode("m.patterns").alias("pattern")).distinct()
    marked = marked.join(accepted, "pattern").groupBy("doc_id", "text_key", "start", "end").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    marked = marked.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    marked = write(marked, f"{out_dir}/marked")
    rows = found.join(marked, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    plain = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)],
        F.sha2(_joined(F.filter(plain, lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _joined(F.sort_array(F.concat(plain, F.coalesce("new", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"), run_dir(spark, "personal"))
