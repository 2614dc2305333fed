"""Suggest owners for unowned schemas, using a model trained on schemas with known owners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.names import SCHEMA_KEY, extract_schema_key
from stewardlens.functions.numbers import total
from stewardlens.models.linear import fit_logistic
from stewardlens.operators import events, lineage, snapshots
from stewardlens.sources.scratch import materialize

# Signals that link a candidate to a schema, mapped to their descriptions in the output.
SIGNALS = {
    "alters": "alters its tables",
    "uses": "uses it",
    "feeds": "owns schemas that feed it or that it feeds",
    "shared_alters": "owns schemas altered by the same people",
    "shared_uses": "owns schemas used by the same people",
    "shared_name": "owns a schema of the same name",
}

# Weights are stored as integer hundredths, so subtracting a schema's own weight from a total is exact.
WEIGHT_UNIT = 100


def _evidence_weight() -> Column:
    """Return a group's log-scaled row count, so that one high-volume account does not outweigh all other users."""
    return F.ceil(WEIGHT_UNIT * F.log1p(F.count("*"))).alias("weight")


def _normalize_email(email_col: str) -> Column:
    """Trim and lowercase an email address so each user's evidence is grouped together. Blanks become null."""
    return F.nullif(F.lower(F.trim(email_col)), F.lit(""))


def _build_schema_associations(
    schemata: DataFrame, tables: DataFrame, audit: DataFrame
) -> DataFrame:
    """Build each schema's weighted associations (`via`): the users who alter or access it, and its name."""
    editors = snapshots.with_schema_key(tables).select(
        *SCHEMA_KEY,
        F.lit("alters").alias("signal"),
        _normalize_email("last_altered_by").alias("via"),
    )
    users = events.once(
        events.get_access_events(audit),
        *extract_schema_key("object_accessed"),
        "user_email",
    ).select(
        *SCHEMA_KEY,
        F.lit("uses").alias("signal"),
        _normalize_email("user_email").alias("via"),
    )
    schema_names = schemata.selectExpr(
        *SCHEMA_KEY, "'name' AS signal", "schema_name AS via"
    )
    return (
        union_by_name(editors, users, schema_names)
        .dropna()
        .groupBy(*SCHEMA_KEY, "signal", "via")
        .agg(_evidence_weight())
    )


def _compute_association_votes(associations: DataFrame, owners: DataFrame) -> DataFrame:
    """Emit a vote per schema association for the owner with the highest leave-one-out weight for it.

    Excluding the schema itself lowers only one owner's total, so the winner is always one of the association's
    top two owners. This avoids a pairwise self-join of schemas.
    """
    association_key = ["signal", "via"]
    with_owners = associations.join(owners, SCHEMA_KEY, "left")
    top_owners = (
        with_owners.filter(F.col("business_owner").isNotNull())
        .groupBy(*association_key, F.col("business_owner").alias("candidate"))
        .agg(F.sum("weight").alias("held"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(association_key).orderBy(F.desc("held"), "candidate")
            ),
        )
        .filter(F.col("place") <= 2)
    )
    return (
        skew_aware_join(with_owners, top_owners, association_key)
        .withColumn(
            "elsewhere", F.expr("held - IF(candidate = business_owner, weight, 0)")
        )
        .filter(F.col("elsewhere") > 0)
        .groupBy(
            *SCHEMA_KEY,
            F.concat(F.lit("shared_"), "signal").alias("signal"),
            "via",
            "weight",
        )
        .agg(F.expr("min(struct(-elsewhere, candidate)).candidate AS candidate"))
        .drop("via")
    )


def _compute_lineage_votes(table_lineage: DataFrame, owners: DataFrame) -> DataFrame:
    """Emit votes for the owners of each schema's direct upstream and downstream schemas."""
    bidirectional_edges = lineage.edges(table_lineage).selectExpr(
        "stack(2, source, target, target, source) AS (near, far)"
    )
    return (
        bidirectional_edges.select(
            F.struct(*extract_schema_key("near")).alias("near"),
            *extract_schema_key("far"),
        )
        .filter(F.col("near") != F.struct(*SCHEMA_KEY))
        .groupBy("near", *SCHEMA_KEY)
        .agg(_evidence_weight())
        .join(owners, SCHEMA_KEY)
        .selectExpr(
            "near.*", "'feeds' AS signal", "business_owner AS candidate", "weight"
        )
    )


def _candidates(votes: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate votes by schema and candidate, adding schema totals per signal and the count of other schemas owned."""
    signal_sums = (
        total(F.when(F.col("signal") == name, F.col("weight"))).alias(name)
        for name in SIGNALS
    )
    candidate_votes = materialize(
        votes.groupBy(*SCHEMA_KEY, "candidate").agg(*signal_sums)
    )
    schema_totals = candidate_votes.groupBy(SCHEMA_KEY).agg(
        *(F.sum(name).alias(f"all_{name}") for name in SIGNALS)
    )
    with_totals = skew_aware_join(
        candidate_votes, schema_totals.join(owners, SCHEMA_KEY, "left"), SCHEMA_KEY
    )
    ownership_counts = owners.groupBy(F.col("business_owner").alias("candidate")).agg(
        F.count("*").alias("owned")
    )
    return skew_aware_join(
        with_totals, ownership_counts, ["candidate"], "left"
    ).selectExpr(
        *SCHEMA_KEY,
        "candidate",
        "candidate = business_owner AS is_owner",
        "coalesce(owned, 0) - IF(candidate = business_owner, 1, 0) AS owned_elsewhere",
        *SIGNALS,
        *(f"all_{name}" for name in SIGNALS),
    )


def suggest_schema_owners(
    schemata: DataFrame,
    schema_tags: DataFrame,
    tables: DataFrame,
    audit: DataFrame,
    table_lineage: DataFrame,
) -> DataFrame:
    """Return the most likely owner, confidence and evidence for each schema with a missing or blank owner.

    Anyone linked to a schema by one of `SIGNALS` is a candidate. A logistic regression learns the signal weights
    from owned schemas, whose features exclude their own owner tag to avoid target leakage. Schemas without
    candidates are returned with nulls. Email addresses are compared and returned in lowercase.
    """
    owners = (
        snapshots.get_schema_owners(schema_tags)
        .withColumn("business_owner", _normalize_email("business_owner"))
        .dropna()
    )
    associations = materialize(_build_schema_associations(schemata, tables, audit))
    votes = union_by_name(
        associations.filter(F.col("signal").isin(*SIGNALS)).withColumnsRenamed(
            {"via": "candidate"}
        ),
        _compute_association_votes(associations, owners),
        _compute_lineage_votes(table_lineage, owners),
    )
    candidates = _candidates(votes, owners)

    vote_shares = [
        F.col(name) / F.greatest(f"all_{name}", F.lit(1)) for name in SIGNALS
    ]
    log_weights = [
        F.log1p(F.col(prefix + name) / WEIGHT_UNIT)
        for name in SIGNALS
        for prefix in ("", "all_")
    ]
    ownership_features = [F.log1p("owned_elsewhere"), F.col("owned_elsewhere") > 0]
    features = [
        *vote_shares,
        *(share > 0 for share in vote_shares),
        *log_weights,
        *ownership_features,
    ]
    confidence = fit_logistic(
        candidates.filter(F.col("is_owner").isNotNull()), features, F.col("is_owner")
    )

    evidence = F.concat_ws(
        "; ",
        *(
            F.when(F.col(name) > 0, description)
            for name, description in SIGNALS.items()
        ),
    )
    suggestion = F.struct(
        confidence.alias("confidence"),
        sum(vote_shares),
        "candidate",
        evidence.alias("evidence"),
    )
    top_suggestions = (
        candidates.filter(F.col("is_owner").isNull())
        .groupBy(SCHEMA_KEY)
        .agg(F.max(suggestion).alias("best"))
    )
    return (
        schemata.join(owners, SCHEMA_KEY, "left_anti")
        .join(top_suggestions, SCHEMA_KEY, "left")
        .selectExpr(
            *SCHEMA_KEY,
            "best.candidate AS suggested_owner",
            "best.confidence",
            "best.evidence",
        )
    )
