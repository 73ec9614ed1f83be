import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import SILVER_SCHEMA, collect_sorted_rows, table
from tillwatch.errors import MissingColumnsError
from tillwatch.functions.times import TIMESTAMP_ZONE
from tillwatch.operators.cleaning import clean
from tillwatch.operators.patterns import ChildRule, DeiRule, Rules, UpgradeRule, detect
from tillwatch.operators.percentiles import rank_pairs
from tillwatch.operators.quality import quality_report
from tillwatch.plans.detection_run import run_detection

PAIRS_SCHEMA = "merchant string, customer string, txn_count bigint, avg_value double"


def rank_by_brute_force(pairs, min_txns):
    ranked = []
    for merchant, customer, count, value in pairs:
        peers = [pair for pair in pairs if pair[0] == merchant]
        total = sum(peer[2] for peer in peers)
        n_others = max(len(peers) - 1, 1)
        n_fewer = sum(peer[2] < count for peer in peers)
        n_more = sum(peer[2] > count for peer in peers)
        n_lower_value = sum(
            value is not None and (peer[3] is None or peer[3] < value) for peer in peers
        )
        if merchant is not None and total > min_txns:
            ranked.append(
                (
                    merchant,
                    customer,
                    count,
                    value,
                    n_fewer / n_others,
                    n_more / n_others,
                    n_lower_value / n_others,
                    total,
                )
            )
    return set(ranked)


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(3)
    values = [None, -5.0, -1e-9, 0.0, 1e-9, 9.99, 9.990000001, 1e300]
    merchant_sizes = {"chain": 400, "shop": 40, "": 2, None: 5} | {
        f"stall{number}": 1 for number in range(200)
    }
    return [
        (
            merchant,
            str(n) if n else None,
            rng.choice([1, 1, 2, 3, 90]),
            rng.choice([*values, rng.uniform(-9, 90)]),
        )
        for merchant, size in merchant_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize(
    ("min_txns", "window_pairs"),
    [(0, 10_000), (0, 100), (1, 0), (150, 10_000), (10**6, 0)],
)
def test_percentiles_are_exact_for_every_ranking_strategy(
    spark, pairs, min_txns, window_pairs
):
    ranked = collect_sorted_rows(
        rank_pairs(
            table(spark, pairs, PAIRS_SCHEMA),
            min_txns=min_txns,
            window_pairs=window_pairs,
        )
    )
    assert len(set(ranked)) == len(ranked)
    assert set(ranked) == rank_by_brute_force(pairs, min_txns)


@pytest.mark.parametrize(
    "rule",
    [
        UpgradeRule(150, 0.7, 0.05),
        UpgradeRule(0, 0.0, 0.4),
        UpgradeRule(1, 0.5, 0.6, least_frequent=True),
        UpgradeRule(150, 0.3, 1.0),
    ],
)
def test_cutoffs_select_the_same_customers_as_full_ranking(spark, pairs, rule):
    expected = {
        (merchant, customer)
        for merchant, customer, _, _, txn_pct_asc, txn_pct_desc, value_pct, _ in rank_by_brute_force(
            pairs, rule.min_txns
        )
        if (txn_pct_desc if rule.least_frequent else txn_pct_asc)
        >= rule.min_txn_percentile
        and value_pct <= rule.max_value_percentile
    }
    actual = collect_sorted_rows(
        rule.matches(table(spark, pairs, PAIRS_SCHEMA), window_pairs=0).select(
            "merchant", "customer"
        )
    )
    assert expected and len(actual) == len(expected) and set(actual) == expected


def test_upgrade_rule_rejects_out_of_range_percentile():
    with pytest.raises(ValueError, match="from 0 to 1"):
        UpgradeRule(min_txn_percentile=90)


@pytest.mark.parametrize("window_pairs", [100, 0])
@pytest.mark.parametrize(
    ("rule", "customers"),
    [
        (UpgradeRule(min_txns=65), ["10", "11"]),
        (UpgradeRule(min_txns=66), []),
        (UpgradeRule(min_txns=65, least_frequent=True), ["1"]),
        (UpgradeRule(min_txns=65, max_value_percentile=0.0), ["11"]),
    ],
)
def test_upgrade_rule_boundary_conditions(spark, rule, customers, window_pairs):
    low_values = {11: None, 10: 1.0, 9: 1.0, 1: 1.0}
    pairs = [
        ("M", str(count), count, low_values.get(count, 50.0)) for count in range(1, 12)
    ]
    matches = rule.matches(
        table(spark, [*pairs, ("alone", "only", 99, 1.0)], PAIRS_SCHEMA),
        window_pairs=window_pairs,
    )
    assert sorted(row.customer for row in matches.collect()) == customers


def test_child_rule_boundary_conditions(spark):
    silver = [("M", "enough", None, 22.99)] * 79 + [("M", "enough", None, None)]
    silver += [("M", "too few", None, 1.0)] * 79 + [
        ("M", "no amounts", None, None)
    ] * 80
    silver += [
        ("M", "exactly at the limit", None, amount)
        for amount in (22.9, 23.1, 22.7, 23.3)
    ] * 20
    silver += [(None, None, None, -1.0)] * 80
    assert collect_sorted_rows(detect(table(spark, silver, SILVER_SCHEMA))) == [
        ("PatId2", "CHILD", None, None),
        ("PatId2", "CHILD", "enough", "M"),
    ]


def test_dei_rule_boundary_conditions(spark):
    gender_counts = {
        "found": (102, 101),
        "at the floor": (102, 100),
        "equal": (101, 101),
        None: (102, 101),
    }
    silver = [
        (merchant, customer, gender, 1.0)
        for merchant, (male_count, female_count) in gender_counts.items()
        for gender, count in (("M", male_count), ("F", female_count), ("f", 5))
        for customer in [None, *map(str, range(count)), "0"]
    ]
    assert collect_sorted_rows(detect(table(spark, silver, SILVER_SCHEMA))) == [
        ("PatId3", "DEI-NEEDED", "", None),
        ("PatId3", "DEI-NEEDED", "", "found"),
    ]


def test_run_detection_applies_custom_rules_counts_matches_and_sets_current_timestamp(
    spark,
):
    rules = Rules(child=ChildRule(2, 5.0, "Tiny", "WATCH"), dei=DeiRule(female_floor=0))
    silver = [
        ("M", "a", "M", 1.0),
        ("M", "a", "M", 2.0),
        ("M", "b", "M", 9.0),
        ("M", "c", "F", 9.0),
    ]
    run = run_detection(table(spark, silver, SILVER_SCHEMA), rules)
    assert run.match_counts == {"PatId1": 0, "Tiny": 1, "PatId3": 1}
    detection = run.detections.filter("actiontype = 'WATCH'").first()
    age = datetime.now(UTC) - datetime.fromisoformat(detection.detectiontime).replace(
        tzinfo=TIMESTAMP_ZONE
    )
    assert detection.customer == "a" and timedelta(0) <= age < timedelta(minutes=5)


@pytest.mark.parametrize("job", [clean, detect, quality_report])
def test_error_lists_all_missing_columns(spark, job):
    with pytest.raises(MissingColumnsError, match="amount, gender$"):
        job(table(spark, [], "Merchant string, customer string"))


def test_clean_passes_through_unknown_columns(spark):
    schema = "till int, merchant string, customer string, gender string, amount string, zipcodeOri string"
    silver = clean(table(spark, [(4, "'M'", "'C'1'", "''", "x", "'7'")], schema))
    assert silver.first().asDict() == {
        "till": 4,
        "merchant": "M",
        "customer": "C1",
        "gender": "",
        "amount": None,
    }
