"""Entity resolution for unknown company names, so that each company needs only one new code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
    translate,
    trim,
)

from cargolink.operators.graph import find_roots
from cargolink.operators.joins import salted_join
from cargolink.operators.similarity import generate_deletion_keys
from cargolink.sources.scratch import stage

# Legal form suffixes, which vary across bills from the same company.
LEGAL_FORMS = (
    "BV",
    "CO",
    "CORP",
    "GMBH",
    "INC",
    "LIMITED",
    "LLC",
    "LP",
    "LTD",
    "PLC",
    "SA",
)

# Accented uppercase letters and the ASCII equivalents used in manual data entry.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Any line after the first that contains a digit is treated as the company's address.
ADDRESS_LINE = r"[\r\n][^\r\n\d]*\d[^\r\n]*"

# Stems of the placeholder values entered when a bill names no company.
PLACEHOLDER_NAMES = "^(TO(THE)?ORDER|SAMEAS)|^(NA|NONE|TBA|TBD|UNKNOWN|VARIOUS)$"

# Unless it occurs just once, a stem can only be a typo of one at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 2


def stem_company_name(name: Column) -> Column:
    """Strip the address, accents, punctuation, spaces and legal form from a normalised name."""
    words = trim(regexp_replace(_clean_name(name), r"[^\p{L}\p{N}]+", " "))
    stem = regexp_replace(words, rf"( ({'|'.join(LEGAL_FORMS)}))+$| ", "")
    return coalesce(nullif(stem, lit("")), name)


def cluster_companies(names: DataFrame, min_typo_length: int = 6) -> DataFrame:
    """Assign each ``spelling`` to a cluster, named after the member with the most ``mentions``.

    Names with the same stem share a cluster. A rare stem is then merged into the most frequent stem
    one typo away. Edges only point from rare to frequent stems, so a misspelling close to two real
    companies can't merge them transitively. Stems shorter than ``min_typo_length`` are never
    treated as typos, as most short near-matches are different companies. ``stand_in`` flags
    placeholder clusters such as "to order", which need no code.
    """
    names = stage(names.withColumn("stem", stem_company_name(col("spelling"))))
    paths = find_roots(_find_typo_edges(names, min_typo_length))
    roots = paths.select(col("node").alias("stem"), "root")
    joined = salted_join(names, roots, "stem", "left")
    members = joined.withColumn("root", coalesce("root", "stem"))
    clusters = members.groupBy("root").agg(
        min_by("spelling", struct(-col("mentions"), "spelling")).alias("cluster_name"),
        count("*").alias("cluster_spellings"),
        F.sum("mentions").alias("cluster_mentions"),
    )
    return salted_join(members, clusters, "root").select(
        col("spelling").alias("typed_name"),
        "mentions",
        "cluster_name",
        "cluster_spellings",
        "cluster_mentions",
        col("root").rlike(PLACEHOLDER_NAMES).alias("stand_in"),
    )


def _find_typo_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Return edges from each rare stem (``node``) to the frequent stem it misspells (``parent``).

    Strings one typo apart share a deletion key. Stems link only to the most frequent stem for each
    key, which avoids pairwise comparison within a group. Keys are generated from the full name as
    well as the stem, since the typo may be in the legal form.
    """
    stem_counts = names.groupBy("stem").agg(F.sum("mentions").alias("weight"))
    full_name = regexp_replace(_clean_name(col("spelling")), r"[^\p{L}\p{N}]", "")
    variants = (
        salted_join(names, stem_counts, "stem")
        .select("weight", "stem", explode(array("stem", full_name)).alias("form"))
        .where(length("stem") >= min_length)
        .distinct()
    )
    keyed = stage(generate_deletion_keys(variants, "form", 1).drop("form"))
    top_stems = keyed.groupBy("key").agg(
        F.max(struct("weight", "stem")).alias("leader")
    )
    is_rare = (col("weight") == 1) | (
        col("weight") * TYPO_FREQUENCY_RATIO <= col("leader.weight")
    )
    return (
        salted_join(keyed, top_stems, "key")
        .where(is_rare & (col("stem") != col("leader.stem")))
        .groupBy(col("stem").alias("node"))
        .agg(F.max("leader")["stem"].alias("parent"))
    )


def _clean_name(name: Column) -> Column:
    return regexp_replace(
        translate(name, ACCENTED, UNACCENTED), ADDRESS_LINE + r"|[\p{M}.]", ""
    )
