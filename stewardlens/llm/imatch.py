"""I-Match document fingerprints with randomised lexicons, using only built-in DataFrame functions.

Based on Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004). Very common terms are uninformative and very rare ones are mostly noise, so a signature hashes
only the sorted distinct terms in a band of inverse document frequency (IDF). Changing one such term still changes
the signature, so extra signatures are computed over random subsets of the lexicon, some of which exclude that term.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.documents import text_or_empty
from stewardlens.sources.scratch import save

# IDF is ln(documents / documents with the term). Keep document frequencies from 1 in 20 to 1 in 500.
IDF_BAND = (math.log(20), math.log(500))
# The random subsets sample 1/2, 1/4 and so on of the lexicon. Dense subsets tolerate small edits and sparse ones
# large edits, so the number of matching signatures decreases gradually as two texts diverge.
SUBSETS_PER_SHARE = 6
SUBSET_SHARES = tuple(
    2.0**-exponent for exponent in range(1, 10) for _ in range(SUBSETS_PER_SHARE)
)
# With fewer lexicon terms than this, unrelated texts would collide, so the main signature hashes all of their terms.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 1_000_000

_HASH_SEED = 42


def _terms() -> Column:
    """Return the distinct lowercase words of a text. The first element is always the empty string."""
    return F.array_distinct(
        F.split(F.concat(F.lit(" "), F.lower(text_or_empty())), r"[^\p{L}\p{M}\p{N}]+")
    )


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return every `term` whose IDF, computed over all rows of `docs`, is within `idf_band`.

    The lexicon size is at most e^(upper bound) times the average number of terms per document, regardless of
    corpus size. The broadcast hint is added only if the row count confirms that the result is small.
    """
    doc_freqs = (
        docs.select(F.explode(_terms()).alias("term"))
        .filter("term != ''")
        .groupBy("term")
        .count()
    )
    in_band = F.log(F.lit(docs.count()) / F.col("count")).between(*idf_band)
    lexicon = save(doc_freqs.filter(in_band).select("term"))
    return (
        F.broadcast(lexicon.rows)
        if lexicon.count <= MAX_BROADCAST_TERMS
        else lexicon.rows
    )


def _subset_signature(subset_id: int, fraction: float) -> Column:
    """Hash a text's terms in one random lexicon subset, or return the empty string if it has none."""
    threshold = round(fraction * 2**32) - 2**31
    subset = F.filter("terms", lambda term: F.hash(term, F.lit(subset_id)) < threshold)
    # An empty array hashes to the seed, so subtracting the seed gives 0, which is trimmed to the empty string.
    hex_digest = F.hex(
        (F.hash(subset).cast("long") - _HASH_SEED).bitwiseAND(0xFFFFFFFF)
    )
    return F.ltrim(hex_digest, F.lit("0"))


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `keys`, pass-through `carried` columns and text `fingerprint` (colon-separated signatures).

    Equal texts have equal fingerprints; null, empty and wordless texts share one. Keys may be null or non-unique.
    Rows with duplicate keys and text are all returned, but take their `carried` values from one of the duplicates.
    Other columns are ignored, texts are never truncated, and empty input gives empty output. If `docs` is
    partitioned by one of the keys and the lexicon is broadcast, no shuffle is needed.
    """
    terms = docs.select(
        *keys, F.struct(*carried).alias("_carried"), _terms().alias("_terms")
    )
    terms = terms.withColumn("_all_terms", F.xxhash64(F.sort_array("_terms")))
    terms = terms.select(
        "_all_terms", *keys, "_carried", F.explode_outer("_terms").alias("_term")
    )
    # The empty term is a per-row sentinel, so that texts with no lexicon terms are not dropped.
    is_sentinel = F.col("_term") == ""
    in_lexicon = F.col("_known").isNotNull()
    matched = terms.join(
        lexicon.select(F.col("term").alias("_known")),
        F.col("_term") == F.col("_known"),
        "left",
    )
    matched = matched.filter(is_sentinel | in_lexicon).select(
        "_all_terms",
        *keys,
        F.when(is_sentinel, F.col("_carried")).alias("_carried"),
        F.when(in_lexicon, F.hash("_term")).alias("_term"),
    )
    doc_terms = matched.groupBy("_all_terms", *keys).agg(
        F.sort_array(F.collect_set("_term")).alias("terms"),
        F.first("_carried", ignorenulls=True).alias("_carried"),
        F.count("_carried").alias("_copies"),
    )
    main_signature = F.hex(
        F.when(F.size("terms") >= MIN_TERMS, F.xxhash64("terms")).otherwise(
            F.col("_all_terms")
        )
    )
    fingerprint = F.lower(
        F.concat_ws(
            ":",
            main_signature,
            *(_subset_signature(*subset) for subset in enumerate(SUBSET_SHARES)),
        )
    )
    fingerprinted = doc_terms.select(
        *keys, "_carried.*", fingerprint.alias("fingerprint"), "_copies"
    )
    return fingerprinted.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    ).drop("_copies")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction (0 to 1) of lexicon terms that two fingerprinted texts have in common.

    Each halving of the differing terms makes the subsets of one more sampling rate match. Equal fingerprints give 1.
    """
    matches = F.zip_with(
        F.split(left, ":"),
        F.split(right, ":"),
        lambda x, y: F.when(F.concat(x, y) != "", x == y),
    )
    num_matches = F.size(F.filter(matches, lambda is_match: is_match))
    num_compared = F.size(F.array_compact(matches))
    return (1 - F.pow(0.5, num_matches / SUBSETS_PER_SHARE)) / (
        1 - F.pow(0.5, num_compared / SUBSETS_PER_SHARE)
    )
