"""The policies and LLM responses in these tests are synthetic."""

from __future__ import annotations

import json
import math
import random
import statistics

import pytest
from lossline.operators.prior_history import prior_history
from lossline.plans import investigation as investigation_plans
from lossline.runtime.bounded import from_records
from tests.helpers import NAN, as_dicts, table, transactions

ALERTS_SCHEMA = "id int, cc_num bigint, category string, amt double, probability double"


def test_prior_history_matches_brute_force(spark, either_size):
    rng = random.Random(3)
    amount_generators = {
        1: lambda n: rng.uniform(-5, 90),
        2: float,
        3: lambda n: -float(n),
        4: lambda n: rng.choice([1.0, 2.0]),
    }
    rows = []
    for n in range(1500):
        card = rng.choice([1, 1, 2, 3, 4, None, rng.randrange(5, 60)])
        amt = rng.choice(
            [None, NAN, *[amount_generators.get(card, amount_generators[1])(n)] * 20]
        )
        rows.append(
            {
                "row_seq": n,
                "cc_num": card,
                "amt": amt,
                "unix_time": rng.choice([None, *[n // 7] * 40]),
            }
        )
    alerts_df = from_records(
        spark,
        [{"trans_num": f"t{n // 3 * 2}"} for n in range(2400)],
        "trans_num string",
    )

    actual = {
        row["trans_num"]: row
        for row in as_dicts(prior_history(transactions(spark, rows), alerts_df))
    }
    assert len(actual) == 750
    for n, row in list(enumerate(rows))[::2]:
        has_card_and_time = row["cc_num"] is not None and row["unix_time"] is not None
        card_rows = [
            other
            for other in rows[:n]
            if has_card_and_time and other["cc_num"] == row["cc_num"]
        ]
        prior_amounts = [
            other["amt"] for other in card_rows if other["unix_time"] is not None
        ]
        finite_amounts = [
            amt for amt in prior_amounts if amt is not None and math.isfinite(amt)
        ]
        expected = len(prior_amounts), (
            statistics.median(finite_amounts) if finite_amounts else None
        )
        assert (
            actual[f"t{n}"]["prior_count"],
            actual[f"t{n}"]["prior_median"],
        ) == expected


def test_offline_drafter_preserves_rule_recommendation_and_cites_top_hit(
    spark, data_dir
):
    drafts = as_dicts(
        investigation_plans.drafted_dispositions(spark, data_dir), "score_id"
    )
    rule_results = as_dicts(
        investigation_plans.investigate_alerts(spark, data_dir), "score_id"
    )
    for draft, rule_result in zip(drafts, rule_results, strict=True):
        assert (draft["drafted_by"], draft["recommendation"]) == (
            "model",
            rule_result["recommendation"],
        )
        assert (
            draft["citations"] == rule_result["citations"].split(", ")[0]
            and draft["citations"] in draft["rationale"]
        )
