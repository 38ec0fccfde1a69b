"""Test estimates against exact results, and models against held-out or synthetic ground truth."""

import bisect
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from quarterbook.models import anomalies, classifiers, clipping, cost_index, forecast
from quarterbook.operators import estimates
from quarterbook.plans import inputs, inputs_sql
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_df,
    make_ledger_rows,
    money,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_ledger(spark):
    """Return a single-period ledger with more rows and operators than the sketches can represent exactly."""
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "id AS row_id",
        "id div 3 * 7919 AS entity_id",
        "2025 AS ref_year",
        "'1T' AS ref_quarter",
        "cast(9999999999000000.01 + id AS decimal(18,2)) AS amount",
        "'SP' AS state_code",
    )


def get_quarterly_totals(data_dir):
    return collect_tuples(
        run_sql(
            data_dir,
            f"WITH {inputs_sql.QUARTERLY_TOTALS} SELECT entity_id, step, total FROM quarterly",
        )
    )


def test_approx_distinct_count_ignores_duplicates_and_order(long_ledger):
    baseline_df = estimates.approx_entities_per_state(long_ledger.coalesce(1))
    assert baseline_df.first().n_entities == pytest.approx(100_000, rel=0.05)
    assert_same_rows(
        estimates.approx_entities_per_state(
            long_ledger.union(long_ledger).repartition(5)
        ),
        baseline_df,
    )


def test_approx_quantiles_preserve_decimal_precision_for_large_amounts(long_ledger):
    for row in estimates.approx_amount_quantiles(long_ledger).collect():
        rank = row.amount - money("9999999999000000.01")
        assert rank == int(rank) and abs(rank - 3000 * row.pct) <= 300


def test_finds_frequent_descriptions_in_high_cardinality_column(spark):
    expr = "CASE WHEN id % 200 = 0 THEN 'evento' WHEN id % 260 = 1 THEN 'raro' ELSE string(id) END AS descricao"
    ((description, n_rows, _),) = collect_tuples(
        estimates.approx_frequent_descriptions(spark.range(400_000).selectExpr(expr))
    )
    assert description == "EVENTO" and abs(n_rows - 2000) <= 400


def test_audit_sample_is_uniform_and_deterministic(long_ledger):
    sample = estimates.audit_sample(long_ledger)
    assert (
        sample.count() == 3000
        and 1350 < sample.filter("row_id < 150000").count() < 1650
    )
    assert_same_rows(
        estimates.audit_sample(long_ledger.repartition(3, "amount")), sample
    )
    assert estimates.audit_sample(long_ledger, seed=1).intersect(sample).count() < 100


def test_cost_index_ignores_new_entities_and_is_null_for_unlinked_periods(spark):
    filings = [
        (1, "1T", 10),
        (1, "2T", 11),
        (2, "2T", 5000),
        (3, "3T", 7),
        (3, "4T", 9),
    ]
    ledger = make_ledger_rows(
        *(
            {"entity_id": entity_id, "ref_quarter": quarter, "amount": amount}
            for entity_id, quarter, amount in filings
        )
    )
    index_df = cost_index.like_for_like_index(
        create_df(spark, "expense_ledger", ledger)
    ).select("ref_quarter", "cost_index")
    assert_same_rows(
        index_df, [("1T", 100.0), ("2T", 110.0), ("3T", None), ("4T", None)]
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(5)
    quarters = {
        "1T": [
            round(rng.lognormvariate(8, 2), 2) * rng.choice([1, 1, 1, -1])
            for _ in range(6000)
        ],
        "2T": [7] * 40 + [10**power for power in range(2, 15)],
        "3T": [5],
    }
    expected = []
    for quarter, totals in quarters.items():
        inliers = totals
        while len(inliers) > 1:
            mean, threshold, previous_count = (
                statistics.fmean(inliers),
                3 * statistics.stdev(inliers),
                len(inliers),
            )
            inliers = [total for total in inliers if abs(total - mean) <= threshold]
            if len(inliers) == previous_count:
                break
        expected.append(
            (
                2025,
                quarter,
                len(totals),
                len(inliers),
                statistics.fmean(totals),
                statistics.fmean(inliers),
            )
        )
    rows = (
        {"entity_id": n, "ref_quarter": q, "amount": total}
        for q in quarters
        for n, total in enumerate(quarters[q])
    )
    assert_same_rows(
        clipping.clipped_market_mean(
            create_df(spark, "expense_ledger", make_ledger_rows(*rows))
        ),
        expected,
    )


@pytest.mark.parametrize("year, quarter", [(2025, "4T"), (2025, "1T"), (2024, "3T")])
def test_forecast_outperforms_previous_quarter_baseline(
    spark, sample_dir, year, quarter
):
    rows = forecast.forecast_quarter_totals(
        inputs.ledger(spark, sample_dir), year, quarter
    ).collect()
    eval_rows = [row for row in rows if (row.actual_total or 0) > 0]

    def median_relative_error(prediction_col):
        return statistics.median(
            abs(float(row[prediction_col]) / float(row.actual_total) - 1)
            for row in eval_rows
        )

    assert len(eval_rows) >= 200 and median_relative_error(
        "forecast"
    ) <= 0.9 * median_relative_error("previous_total")


def test_category_is_predicted_whenever_training_data_exists(spark):
    operators = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (4, None), (5, "B")],
        "entity_id bigint, category string",
    )
    descriptions = {1: "exames", 2: "exames", 3: "dentes", 4: None, 5: "inédito"}
    ledger = create_df(
        spark,
        "expense_ledger",
        make_ledger_rows(
            *({"entity_id": k, "description": descriptions[k]} for k in descriptions)
        ),
    )
    assert_same_rows(
        classifiers.predict_entity_category(operators, ledger),
        [(4, None, "A"), (5, "B", "A")],
    )
    untrained_predictions = classifiers.predict_entity_category(
        operators.filter("entity_id > 3"), ledger
    )
    assert_same_rows(untrained_predictions, [(4, None, None), (5, "B", None)])


def test_unseen_account_falls_back_to_nearest_ancestor(spark):
    train_rows = (
        [("4", "Despesas")] * 3 + [("411", "Eventos")] * 9 + [("461", "Aluguel")] * 3
    )
    lines = [(5 * n + 1, *line) for n, line in enumerate(train_rows)] + [
        (-int(c), c, None) for c in ("4", "4119", "469")
    ]
    df = spark.createDataFrame(
        lines, "line_id bigint, cd_conta_contabil string, descricao string"
    )
    predictions = classifiers.classify_claims_lines(df).drop("is_claims")
    assert_same_rows(predictions, [(-4, False), (-4119, True), (-469, False)])


def test_long_account_code_prefix_can_determine_label(spark):
    lines = [
        (n, f"411111{n % 2}{n:03d}", "Eventos" if n % 2 else "Aluguel")
        for n in range(100)
    ]
    df = spark.createDataFrame(
        lines, "line_id bigint, cd_conta_contabil string, descricao string"
    )
    assert_same_rows(
        classifiers.classify_claims_lines(df),
        [(n, n % 2 == 1, n % 2 == 1) for n in range(0, 100, 5)],
    )


def test_detects_mix_shift_between_any_two_descriptions(spark):
    """Use 3,000 description pairs so that collisions would mask some shifts if they shared about 1,000 buckets."""
    filings = spark.range(3000 * 4).selectExpr(
        "id div 4 AS entity_id",
        "2025 AS ref_year",
        "(id % 4 + 1) || 'T' AS ref_quarter",
        "100.00 AS amount",
        "if(id % 4 = 3, 'new ', 'usual ') || (id div 4) AS description",
    )
    operators = spark.range(3000).selectExpr(
        "id AS entity_id", "'Cooperativa' AS category"
    )
    shifted_df = anomalies.score_unusual_filings(filings, operators).filter(
        "mix_vs_history > 3"
    )
    assert collect_tuples(shifted_df.groupBy("ref_quarter").count()) == [("4T", 3000)]


def test_injected_anomalies_rank_highest(spark):
    rng, rows = random.Random(6), []
    for key, year, quarter in itertools.product(
        range(30), (2023, 2024, 2025), by_hand.QUARTERS
    ):
        scale = (
            {(3, 2024, "2T"): 40, (4, 2023, "1T"): 0.02}.get((key, year, quarter), 1)
            * 1000
            * (1 + key % 7)
        )
        for label in (
            ["joias"]
            if (key, year, quarter) == (9, 2025, "3T")
            else ["consultas", "exames", "terapias"]
        ):
            amount = scale * rng.uniform(0.9, 1.1) * (3 if label == "joias" else 1)
            rows.append(
                {
                    "entity_id": key,
                    "ref_year": year,
                    "ref_quarter": quarter,
                    "description": label,
                    "amount": amount,
                }
            )
    rows += [
        {"entity_id": 98, "amount": None},
        {"entity_id": 99, "description": None, "amount": -5},
    ]
    operators = spark.range(30).selectExpr(
        "id AS entity_id", "'Cooperativa' AS category"
    )
    scored_df = anomalies.score_unusual_filings(
        create_df(spark, "expense_ledger", make_ledger_rows(*rows)), operators
    )
    assert_same_rows(
        scored_df.filter("rank_no <= 3").select(
            "entity_id", "ref_year", "ref_quarter", "main_signal"
        ),
        [
            (3, 2024, "2T", "size_vs_history"),
            (4, 2023, "1T", "size_vs_history"),
            (9, 2025, "3T", "mix_vs_history"),
        ],
    )
    scores = [row.score for row in scored_df.orderBy("rank_no").collect()]
    assert (
        len(scores) == 362
        and all(map(math.isfinite, scores))
        and scores == sorted(scores, reverse=True)
    )
