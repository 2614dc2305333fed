"""Test the models against holdout data, synthetic scenarios and exact solutions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stewardlens.functions.times import DAY
from stewardlens.models import anomalies, durations, forecast, leads, owners, profiles
from stewardlens.operators import snapshots
from stewardlens.operators.events import ACCESS_ACTIONS
from stewardlens.plans import estimates
from stewardlens.plans.fragments import AUDIT_CTE
from stewardlens.plans.presets import LEAD_SPLIT_DATE, QUERY_SPLIT_DATE
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    CAMPAIGNS,
    CATALOG_TABLES,
    LEADS,
    QUERY_HISTORY,
    SCHEMA_TAGS,
    SCHEMATA,
    TABLE_LINEAGE,
)
from tests.comparing import assert_rows, connect
from tests.rows import (
    NOW,
    make_audit_event,
    listed,
    schema,
    make_query_history_row,
    make_schema_tag,
)


def run_query(source: str, sql: str, **views: pd.DataFrame) -> pd.DataFrame:
    with connect(source) as connection:
        for name, pdf in views.items():
            connection.register(name, pdf)
        return connection.sql(sql).df()


def test_forecast_matches_least_squares_fit(table):
    rng = Random(0)
    usage = {
        "rising": {
            day: 100 + day + 30 * (day % 7 == 0) + rng.randrange(9)
            for day in range(-40, 0)
            if day % 11
        },
        None: {day: -3 * day for day in range(-14, -2)},
        "too new": dict.fromkeys(range(-13, 0), 5),
    }
    records = [
        {
            "billing_origin_product": product,
            "usage_date": NOW.date() + day * DAY,
            "usage_quantity": Decimal(units),
        }
        for product, daily_usage in usage.items()
        for day, units in [*daily_usage.items(), (0, 10**6)]
    ]

    def build_design_matrix(days: range) -> np.ndarray:
        return np.array(
            [[day, *(day % 7 == weekday for weekday in range(7))] for day in days],
            dtype=float,
        )

    expected = []
    for product in ("rising", None):
        training_days = range(min(usage[product]), 0)
        coefficients = np.linalg.lstsq(
            build_design_matrix(training_days),
            [usage[product].get(day, 0) for day in training_days],
        )[0]
        predictions = np.maximum(
            build_design_matrix(range(14)) @ coefficients, 0
        ).tolist()
        expected += [
            (product, NOW.date() + day * DAY, units, len(training_days))
            for day, units in enumerate(predictions)
        ]
    assert_rows(
        forecast.consumption_forecast(table(BILLING_USAGE, *records), NOW), expected
    )


def test_lead_model_beats_score_band_baseline_on_holdout(spark, large_company):
    losses = run_query(
        large_company,
        """WITH once AS (SELECT DISTINCT *, ifnull(score // 10, -1) AS band, stage = 'Qualified' AS won FROM leads),
        bands AS (SELECT band, (count_if(won) + 1) / (count(won) + 2) AS usual FROM once
                  WHERE created_date < '2025-01-01' GROUP BY band)
        SELECT count(won) AS leads, -avg(ln(abs(probability - 1 + won::INT))) AS model,
               -avg(ln(abs(usual - 1 + won::INT))) AS bands
        FROM scored JOIN once USING (lead_id) JOIN bands USING (band)""",
        scored=estimates.lead_qualification_model(spark, large_company).toPandas(),
    ).iloc[0]
    assert losses.leads > 2000
    assert losses.model < losses.bands - 0.02


def test_lead_model_scores_each_holdout_lead_once_without_label_leakage(
    spark, awkward_company
):
    leads_df, campaigns_df = read_tables(spark, awkward_company, LEADS, CAMPAIGNS)
    is_holdout = F.col("created_date") >= LEAD_SPLIT_DATE
    scored_df = leads.lead_qualification(leads_df, campaigns_df, LEAD_SPLIT_DATE)
    relabeled_df = leads_df.withColumn(
        "stage", F.when(is_holdout, "Qualified").otherwise(F.col("stage"))
    )

    assert_rows(
        scored_df.drop("probability"),
        leads_df.where(is_holdout).select("lead_id", "campaign_id").distinct(),
    )
    assert all(0 < row.probability < 1 for row in scored_df.collect())
    assert_rows(
        scored_df, leads.lead_qualification(relabeled_df, campaigns_df, LEAD_SPLIT_DATE)
    )


@pytest.mark.parametrize("past_wins", [0, 50])
def test_lead_model_handles_empty_or_single_class_training_data(table, past_wins):
    training_rows = [
        {"lead_id": n, "stage": "Qualified", "created_date": date(2024, 1, 1)}
        for n in range(past_wins)
    ]
    leads_df = table(
        LEADS, *training_rows, {"lead_id": -1, "created_date": LEAD_SPLIT_DATE}
    )
    (prediction,) = leads.lead_qualification(
        leads_df, table(CAMPAIGNS), LEAD_SPLIT_DATE
    ).collect()
    assert (
        0.9 < prediction.probability < 1
        if past_wins
        else prediction.probability == pytest.approx(0.5)
    )


def test_lead_model_does_not_overfit_high_cardinality_channel(table):
    rng = Random(0)
    campaigns_df = table(
        CAMPAIGNS,
        *(
            {"campaign_id": number, "channel": f"channel {number}"}
            for number in range(1000)
        ),
    )
    random_leads = [
        {
            "lead_id": n,
            "campaign_id": n % 1000,
            "stage": rng.choice(["Qualified", "Declined"]),
            "created_date": day,
        }
        for n, day in enumerate([date(2024, 1, 1)] * 4000 + [LEAD_SPLIT_DATE] * 1000)
    ]
    scored_df = leads.lead_qualification(
        table(LEADS, *random_leads), campaigns_df, LEAD_SPLIT_DATE
    )
    assert all(0.4 < row.probability < 0.6 for row in scored_df.collect())


def test_duration_model_beats_rows_read_baseline_on_holdout(spark, company):
    errors = run_query(
        company,
        """WITH timed AS (SELECT *, ifnull(len(read_rows::VARCHAR), 0) AS digits FROM query_history
                          WHERE execution_status = 'FINISHED' AND total_duration_ms > 0),
        sizes AS (SELECT digits, geomean(total_duration_ms) AS usual FROM timed
                  WHERE start_time < '2025-02-20' GROUP BY digits)
        SELECT count(*) AS later, count(slowdown) AS scored, avg(abs(ln(slowdown))) AS model,
               avg(abs(ln(timed.total_duration_ms / usual))) AS digits
        FROM timed LEFT JOIN scored USING (statement_id) LEFT JOIN sizes USING (digits)
        WHERE start_time >= '2025-02-20'""",
        scored=estimates.query_duration_model(spark, company).toPandas(),
    ).iloc[0]
    assert errors.scored == errors.later > 500
    assert errors.model < 0.9 * errors.digits


def test_duration_model_has_no_label_leakage(spark, awkward_company):
    (history_df,) = read_tables(spark, awkward_company, QUERY_HISTORY)
    slowed_df = history_df.withColumn(
        "total_duration_ms",
        F.expr("total_duration_ms * IF(start_time < '2025-02-20', 1, 9)"),
    )
    scored_df, rescored_df = (
        durations.query_slowdowns(df, QUERY_SPLIT_DATE)
        for df in (history_df, slowed_df)
    )

    assert all(0 < row.expected_ms < np.inf for row in scored_df.collect())
    assert_rows(
        scored_df.selectExpr("statement_id", "9 * slowdown"),
        rescored_df.select("statement_id", "slowdown"),
    )


def test_duration_model_requires_at_least_one_training_query(table):
    holdout_query = make_query_history_row(NOW, ms=800)
    training_query = make_query_history_row(datetime(2025, 1, 1), ms=400)
    assert durations.query_slowdowns(
        table(QUERY_HISTORY, holdout_query), QUERY_SPLIT_DATE
    ).isEmpty()
    scored_df = durations.query_slowdowns(
        table(QUERY_HISTORY, holdout_query, training_query), QUERY_SPLIT_DATE
    )
    assert_rows(scored_df.drop("statement_id"), [(800, 400.0, 2.0)])


def test_profiles_are_converged_k_means_clusters(spark, large_company):
    counts = run_query(
        large_company,
        f"WITH {AUDIT_CTE} SELECT user_email, action_name FROM happenings WHERE is_access AND user_email IS NOT NULL",
    ).pipe(lambda accesses: pd.crosstab(accesses.user_email, accesses.action_name))
    counts = counts[counts.sum(axis=1) >= 20]
    result = (
        estimates.user_access_profiles(spark, large_company)
        .toPandas()
        .set_index("user_email")
    )
    assert result.event_count.to_dict() == counts.sum(axis=1).to_dict()

    action_distributions = counts.loc[result.index].div(result.event_count, axis=0)
    centroids = action_distributions.groupby(result.profile).mean()
    distances = np.linalg.norm(
        action_distributions.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.profile]
    )
    assert (distances.argmin(axis=1) == result.profile).mean() >= 0.99


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_each_action_distribution_gets_a_profile_regardless_of_frequency(table, mixes):
    user_actions = [ACCESS_ACTIONS[0]] * 30 + list(ACCESS_ACTIONS[:mixes])
    audit_df = table(
        AUDIT_LOG,
        *(
            make_audit_event(user=f"user{n}", action=action)
            for n, action in enumerate(user_actions)
        ),
    )
    profiles_df = profiles.user_access_profiles(audit_df, min_events=1)
    assert_rows(
        profiles_df.select("profile", "distance"),
        [(0, 0.0)] * 30 + [(profile_id, 0.0) for profile_id in range(mixes)],
    )


def test_flags_days_that_deviate_from_user_baseline(table):
    rng = Random(0)
    first_day = datetime(2025, 2, 1)

    def make_session_events(
        user: str, day: int, hour: int, count: int, prefix: str = "usual", **columns
    ) -> list[dict]:
        start = first_day + timedelta(days=day, hours=hour)
        return [
            make_audit_event(
                start + timedelta(minutes=rng.randrange(120)),
                user,
                f"{prefix}{rng.randrange(8)}",
                **columns,
            )
            for _ in range(count)
        ]

    # Synthetic activity: three daytime users, a high-volume nightly job, and a new user.
    daytime_users = ("steady", "hijacked", "hoarder")
    events = [
        row
        for day in range(20)
        for user in daytime_users
        for row in make_session_events(user, day, 9, rng.randrange(8, 14))
    ]
    events += [
        row
        for day in range(21)
        for row in make_session_events("night job", day, 2, rng.randrange(150, 200))
    ]
    events += make_session_events(
        "hijacked", 20, 2, 12, "payroll", source_ip_address="203.0.113.9"
    )
    events += make_session_events("hoarder", 20, 9, 400)
    events += make_session_events("steady", 20, 9, 10) * 40 + make_session_events(
        "steady", 20, 21, 1, "other", source_ip_address=None
    )
    events += (
        make_session_events("newcomer", 19, 9, 1)
        + make_session_events("newcomer", 20, 2, 300, status=403)
        + make_session_events(None, 20, 2, 50)
    )

    scored_df = anomalies.detect_access_anomalies(table(AUDIT_LOG, *events))
    assert scored_df.count() == 4 * 21 + 2
    assert_rows(
        scored_df.where("flagged").select("user_email", "activity_date", "reasons"),
        [
            ("hijacked", date(2025, 2, 21), "new_hours, new_addresses, new_objects"),
            ("hoarder", date(2025, 2, 21), "volume"),
        ],
    )


def test_anomaly_rate_is_low_and_scores_ignore_future_events(spark, company):
    (audit_df,) = read_tables(spark, company, AUDIT_LOG)
    scored_df = anomalies.detect_access_anomalies(audit_df)
    flagged_rows = scored_df.where("flagged").collect()

    assert 0 < len(flagged_rows) < 0.05 * scored_df.count()
    assert all(row.reasons for row in flagged_rows)
    assert_rows(
        scored_df.where("activity_date < '2025-02-15'"),
        anomalies.detect_access_anomalies(audit_df.where("event_time < '2025-02-15'")),
    )


def test_owner_suggestions_beat_schema_name_baseline_on_holdout(spark, large_company):
    schemata_df, tags_df, *activity_dfs = read_tables(
        spark,
        large_company,
        SCHEMATA,
        SCHEMA_TAGS,
        CATALOG_TABLES,
        AUDIT_LOG,
        TABLE_LINEAGE,
    )
    is_holdout = F.pmod(F.hash("catalog_name", "schema_name"), F.lit(5)) == 0
    known_owners_df = (
        snapshots.get_schema_owners(tags_df)
        .withColumn("owner", F.lower(F.trim("business_owner")))
        .where("owner != ''")
    )
    baseline_df = (
        known_owners_df.where(~is_holdout)
        .groupBy("schema_name")
        .agg(F.mode("owner", True).alias("namesake_owner"))
    )
    holdout = (
        owners.suggest_schema_owners(
            schemata_df, tags_df.where(~is_holdout), *activity_dfs
        )
        .join(known_owners_df, ["catalog_name", "schema_name"])
        .join(baseline_df, "schema_name", "left")
        .toPandas()
    )
    is_correct = holdout.suggested_owner == holdout.owner

    assert len(holdout) > 150
    assert is_correct.mean() > (holdout.namesake_owner == holdout.owner).mean() + 0.1
    assert is_correct.mean() == pytest.approx(holdout.confidence.mean(), abs=0.05)
    assert is_correct[holdout.confidence > 0.8].mean() > 0.8


def test_every_unowned_schema_is_listed_even_without_evidence(table):
    suggestions_df = owners.suggest_schema_owners(
        table(SCHEMATA, *map(schema, ["owned", "blank", "unknown"])),
        table(
            SCHEMA_TAGS, make_schema_tag("owned", "ann"), make_schema_tag("blank", " ")
        ),
        table(
            CATALOG_TABLES,
            listed("main.owned.a", by="loader"),
            listed("main.blank.b", by="loader"),
        ),
        table(AUDIT_LOG),
        table(TABLE_LINEAGE),
    )
    assert_rows(
        suggestions_df.select("schema_name", "suggested_owner", "evidence"),
        [
            ("blank", "ann", "owns schemas altered by the same people"),
            ("unknown", None, None),
        ],
    )
