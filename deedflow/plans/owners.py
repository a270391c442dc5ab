"""Owner analyses: related holdings through shared owners, and owner entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import pages as P
from ..operators.components import link_components
from ..operators.loads import write
from ..session import run_dir, spread
from ..sources.tables import Tables

# Words that mark how a party holds title rather than who it is; they are
# ignored when matching owner names.
HOLDING_WORDS = [
    "TRUST", "TRUSTS", "TR", "TRS", "TRUSTEE", "TRUSTEES", "REVOCABLE", "IRREVOCABLE", "LIVING", "FAMILY",
    "ESTATE", "EST", "ETAL", "ET", "AL", "UX", "THE", "OF", "AND",
]
# Words that tell relatives of one name apart; never cut to an initial.
GENERATIONS = ["JR", "SR", "II", "III", "IV"]
# One letter in ten may be wrong.
LONG_SURNAME = 10


def owner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(owner_key, parcel_id) links from stored sales and captured extracts."""
    t = Tables(spark, data_dir)
    stored = t.stored_sales.select("id", "owner_name").distinct().join(t.stored_parcels.select("id", "parcel_id"), "id").select(
        "owner_name", "parcel_id"
    )
    captured = t.sale_extracts.where(~C.is_blank("parcel_id")).select("owner_name", C.parcel_key("parcel_id").alias("parcel_id"))
    pairs = stored.unionByName(captured).where(~C.is_blank("owner_name")).distinct()
    return pairs.select(C.owner_key("owner_name").alias("owner_key"), "parcel_id").where(F.col("owner_key").isNotNull()).distinct()


def owner_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels grouped transitively through shared owner keys, with group size and owner count."""
    out = run_dir(spark, "owner-groups")
    links = write(owner_links(spark, data_dir), f"{out}/owner_links")
    labels = link_components(links.select(F.col("parcel_id").alias("node"), F.col("owner_key").alias("via")), f"{out}/cc")
    labels = labels.select(F.col("node").alias("parcel_id"), F.col("label").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    owners = links.join(labels, "parcel_id").groupBy("group_id").agg(F.count_distinct("owner_key").alias("owners"))
    return labels.join(sizes, "group_id").join(owners, "group_id").select(
        "parcel_id", "group_id", F.col("group_size").cast("bigint"), F.col("owners").cast("bigint")
    )


def _name_occurrences(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = write(P.parse_pages(spread(P.pages_of(t.captured_pages, "site"))), f"{out_dir}/page_parts")
    history, _ = P.owner_history_rows(parts)
    names = (
        t.stored_sales.select(F.lit("stored_sales").alias("source"), "owner_name")
        .unionByName(t.sale_extracts.select(F.lit("sale_extracts").alias("source"), "owner_name"))
        .unionByName(history.select(F.lit("owner_history").alias("source"), F.col("owner").alias("owner_name")))
    )
    return names.where(~C.is_blank("owner_name")).groupBy("source", "owner_name").agg(F.count(F.lit(1)).alias("occurrences"))


def name_words(names: DataFrame) -> DataFrame:
    """(owner_key, surname, rest): a name's words, accents folded, holding words left out and L.L.C. read as LLC.

    The surname is the first long word, which may stand last, or else the first word.
    """
    text = F.regexp_replace(C.fold_accents("owner_key"), r"\b([A-Z])\.(?=[A-Z]\b)", "$1")
    words = F.filter(F.split(F.regexp_replace(text, r"[^A-Z0-9 ]", " "), " "), lambda w: (w != "") & ~w.isin(HOLDING_WORDS))
    long = F.get(F.filter("w", lambda w: F.length(w) >= LONG_SURNAME), F.lit(0))
    at = F.coalesce(F.nullif(F.array_position("w", long), F.lit(0)), F.lit(1)).cast("int")
    return names.select("owner_key", words.alias("w")).where(F.size("w") > 0).withColumn("at", at).select(
        "owner_key", F.get("w", F.col("at") - 1).alias("surname"),
        F.concat(F.slice("w", F.lit(1), F.col("at") - 1), F.slice("w", F.col("at") + 1, F.size("w"))).alias("rest"))


def surname_spellings(words: DataFrame, out_dir: str) -> DataFrame:
    """(surname, spelling): long surnames that agree but for one letter share a spelling.

    Such surnames are alike once a letter is left out of each, so they meet in a
    key and are never compared in pairs.  Short surnames are left alone: theirs
    often differ by one letter.
    """
    surnames = words.where(F.length("surname") >= LONG_SURNAME).select("surname").distinct()
    cuts = F.transform(F.sequence(F.lit(1), F.length("surname")), lambda i: F.concat(
        F.substring(F.col("surname"), F.lit(1), i - 1), F.substring(F.col("surname"), i + 1, F.length("surname"))))
    keys = surnames.select(F.col("surname").alias("node"), F.explode(F.concat(F.array("surname"), cuts)).alias("via"))
    return link_components(keys, out_dir).select(F.col("node").alias("surname"), F.col("label").alias("spelling"))


def name_keys(names: DataFrame) -> DataFrame:
    """Matching keys of each owner key, its surname read as spelled."""
    return word_keys(name_words(names))


def word_keys(base: DataFrame) -> DataFrame:
    """Matching keys of each owner key, from rows of ``name_words``; write these first, since they are read many times.

    * ``S``: the name's words sorted, so word order, accents, punctuation and
      trust or estate wording do not matter;
    * ``I``: the name with some given names cut to initials; an abbreviated
      name links to the one full spelling that agrees on every written word
      and initial, and links nothing when several full spellings agree.  A middle
      initial may be missing where all names agree on it.
    """
    strict = base.select("owner_key", F.concat(F.lit("S:"), F.array_join(F.array_sort(F.concat(F.array("surname"), "rest")), " ")).alias("key"))

    # Names that could agree have the same surname and initials.  A full name
    # is cut only in the ways in which such a name is cut somewhere.
    def initial(word):
        return F.when(word.isin(GENERATIONS), word).otherwise(F.substring(word, 1, 1))

    middle = F.when((F.size("rest") == 2) & (F.length(F.get("rest", F.lit(1))) == 1), F.get("rest", F.lit(1)))
    single = base.where((F.size("rest") == 1) | middle.isNotNull()).select("*", F.get("rest", F.lit(0)).alias("given"), middle.alias("middle"))
    agreed = single.groupBy("surname", "given").agg(F.count_distinct("middle").alias("middles")).where("middles = 1").select("surname", "given")
    shorter = single.where("middle is not null").join(agreed, ["surname", "given"]).select("owner_key", "surname", F.array("given").alias("rest"))
    forms = base.unionByName(shorter)
    given = forms.where(F.size("rest") > 0).select(
        "owner_key", "surname", "rest",
        F.concat_ws(" ", "surname", F.transform("rest", initial)).alias("initials"),
        F.transform("rest", lambda x: F.length(x) == 1).alias("cut"),
    )
    abbreviated = F.exists("cut", lambda c: c)
    short = given.where(abbreviated)
    full = given.where(~abbreviated).drop("cut").join(short.select("initials", "cut").distinct(), "initials")
    form = F.concat_ws(" ", "surname", F.zip_with("rest", "cut", lambda x, c: F.when(c, F.substring(x, 1, 1)).otherwise(x)))
    short = short.select("owner_key", F.concat(F.lit("I:"), form).alias("key"))
    full = full.select("owner_key", F.concat_ws(" ", "surname", "rest").alias("name"), F.concat(F.lit("I:"), form).alias("key"))
    usable = full.groupBy("key").agg(F.count_distinct("name").alias("full_names")).where(F.col("full_names") == 1).join(
        short, "key", "left_semi").select("key")
    dropped = shorter.select("owner_key", F.concat(F.lit("S:"), F.array_join(F.array_sort(F.concat(F.array("surname"), "rest")), " ")).alias("key"))
    return strict.unionByName(dropped).unionByName(short.unionByName(full.drop("name")).join(usable, "key", "left_semi"))


def name_entities(names: DataFrame, out_dir: str) -> DataFrame:
    """(owner_key, entity_id) for distinct owner keys; an entity is named by its smallest owner key."""
    words = write(name_words(write(names, f"{out_dir}/names")), f"{out_dir}/words")
    spellings = surname_spellings(words, f"{out_dir}/spellings")
    spelled = words.join(spellings, "surname", "left").select("owner_key", F.coalesce("spelling", "surname").alias("surname"), "rest")
    keys = word_keys(write(spelled, f"{out_dir}/spelled"))
    labels = link_components(keys.select(F.col("owner_key").alias("node"), F.col("key").alias("via")), f"{out_dir}/cc")
    return labels.select(F.col("node").alias("owner_key"), F.col("label").alias("entity_id"))


def owner_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner name variants resolved into entities.

    One row per (source, raw name): its owner key, the entity it belongs to
    (the smallest owner key of the entity), the entity's most frequent
    spelling, and how many distinct keys the entity holds.
    """
    out = run_dir(spark, "owner-names")
    occ = write(_name_occurrences(spark, data_dir, out), f"{out}/occurrences")
    keyed = write(occ.select("owner_name").distinct().withColumn("owner_key", C.owner_key("owner_name")).where(
        F.col("owner_key").isNotNull()), f"{out}/keys")
    entity = name_entities(keyed.select("owner_key").distinct(), out)
    per_key = occ.join(keyed, "owner_name").groupBy("owner_key").agg(F.sum("occurrences").alias("n"))
    stats = per_key.join(entity, "owner_key").groupBy("entity_id").agg(
        F.max_by("owner_key", F.struct("n", F.col("owner_key"))).alias("entity_name"),
        F.count(F.lit(1)).alias("variants"),
    )
    return occ.join(keyed, "owner_name").join(entity, "owner_key").join(stats, "entity_id").select(
        "source", "owner_name", "owner_key", "entity_id", "entity_name", F.col("variants").cast("bigint"),
        F.col("occurrences").cast("bigint"),
    )
