"""Check sketches against exact results and evaluate models on held-out data."""

import math
import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitstock.functions.text import fold_literal
from kitstock.jobs import estimates, estimates_sql
from kitstock.operators.lineage import materialize
from kitstock.sources.inputs import Inputs
from tests.support import (
    assert_rows_equal,
    at,
    get_data_folder,
    get_executed_plan,
    collect_rows,
    run_sql,
    shuffled_rows,
    write_source,
)

MODELS = {
    estimates.missing_cost_estimate: estimates_sql.KNOWN_COSTS_SQL,
    estimates.product_line_classifier: estimates_sql.KNOWN_LINES_SQL,
    estimates.stockout_risk: estimates_sql.ACTUAL_STOCKOUTS_SQL,
    estimates.outflow_forecast: estimates_sql.ACTUAL_OUTFLOW_SQL,
}


@pytest.fixture(params=["odd", "sf0.1"])
def source(request, odd_source):
    return odd_source if request.param == "odd" else get_data_folder(request.param)


def test_distinct_items(spark, source):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(source, estimates_sql.EXACT_DISTINCT_ITEMS_SQL))
    }
    approximate = collect_rows(estimates.approx_distinct_items(spark, source))
    assert len(approximate) == len(exact)
    for location, week, log_rows, estimate in approximate:
        assert (log_rows, estimate) == (
            exact[location, week][0],
            pytest.approx(exact[location, week][1], rel=0.03),
        )


def test_stock_percentiles(spark, source):
    exact = dict(collect_rows(run_sql(source, estimates_sql.SORTED_QUANTITIES_SQL)))
    approximate = collect_rows(estimates.approx_stock_percentiles(spark, source))
    assert len(approximate) == len(exact)
    for location, count, *percentiles in approximate:
        quantities = exact[location]
        assert count == len(quantities)
        for fraction, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in quantities
            assert bisect_left(quantities, value) <= (fraction + 0.001) * count + 1
            assert bisect_right(quantities, value) >= (fraction - 0.001) * count - 1


def test_busiest_items(spark, source):
    exact = dict(collect_rows(run_sql(source, estimates_sql.UPDATES_PER_ITEM_SQL)))
    approximate = dict(collect_rows(estimates.approx_busiest_items(spark, source)))
    total = sum(exact.values())
    assert {
        item for item, count in exact.items() if count >= 0.001 * total
    } <= approximate.keys()
    for item, estimate in approximate.items():
        assert exact[item] >= 0.0005 * total
        assert abs(estimate - exact[item]) <= 0.00025 * total


def run_and_check_predictions(spark, job, source):
    """Run the job, check all but the last (prediction) column against its SQL, and return a pandas DataFrame."""
    result = job(spark, source).toArrow()
    assert_rows_equal(
        result.select(result.column_names[:-1]), run_sql(source, MODELS[job])
    )
    assert result.columns[-1].null_count == 0
    return result.to_pandas()


def test_cost_model_outperforms_median_baseline(spark):
    pdf = run_and_check_predictions(
        spark, estimates.missing_cost_estimate, get_data_folder("sf0.01")
    )
    held_out = pdf[pdf.row_use == "test"]
    median = pdf[pdf.row_use == "train"].known_cost.median()
    error, baseline = (
        np.log(pred / held_out.known_cost).abs().median()
        for pred in (held_out.estimate, median)
    )
    assert error < 0.25 * baseline


def test_product_line_classifier_meets_accuracy_threshold(spark):
    pdf = run_and_check_predictions(
        spark, estimates.product_line_classifier, get_data_folder("sf0.01")
    )
    held_out = pdf[pdf.row_use == "test"]
    assert set(pdf.predicted_line) <= set(pdf[pdf.row_use == "train"].product_line)
    assert (
        held_out.predicted_line.map(fold_literal)
        == held_out.product_line.map(fold_literal)
    ).mean() > 0.78


def test_cost_model_handles_high_cardinality_categories(spark, tmp_path):
    products = [
        (f"P{i}", str(round(1.005 ** (i // 10), 2)), f"kind{i // 10}")
        for i in range(15_000)
    ]
    pdf = run_and_check_predictions(
        spark,
        estimates.missing_cost_estimate,
        write_source(tmp_path, products=products),
    )
    held_out = pdf[pdf.row_use == "test"]
    median = pdf[pdf.row_use == "train"].known_cost.median()
    error, baseline = (
        np.log(pred / held_out.known_cost).abs().median()
        for pred in (held_out.estimate, median)
    )
    assert error < 0.1 * baseline


def test_product_line_classifier_handles_many_rare_classes(spark, tmp_path):
    listings = [
        (f"S{i}", f"Line {i // 10}", "A.1", *[None] * 5, f"new part model{i // 10}")
        for i in range(21_000)
    ]
    pdf = run_and_check_predictions(
        spark,
        estimates.product_line_classifier,
        write_source(tmp_path, listings=listings),
    )
    assert (pdf.predicted_line == pdf.product_line).all()


def test_stockout_risk_meets_auc_threshold(spark):
    pdf = run_and_check_predictions(
        spark, estimates.stockout_risk, get_data_folder("sf0.01")
    )
    num_positives = pdf.ran_out.sum()
    num_negatives = (~pdf.ran_out).sum()
    assert pdf.risk.between(0, 1).all()
    assert (
        pdf.risk.rank()[pdf.ran_out].mean() - (num_positives + 1) / 2
    ) / num_negatives > 0.76


def test_outflow_forecast_outperforms_mean_baseline(spark):
    pdf = run_and_check_predictions(
        spark, estimates.outflow_forecast, get_data_folder("sf0.01")
    )
    actual = np.log1p(pdf.actual)
    assert (
        math.sqrt(((np.log1p(pdf.forecast) - actual) ** 2).mean()) < 0.75 * actual.std()
    )


@pytest.mark.parametrize("job", [estimates.stockout_risk, estimates.outflow_forecast])
def test_feature_plan_does_not_explode_or_sort_history_per_cutoff(
    spark, tmp_path, monkeypatch, job
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "kitstock.plans.demand_models.materialize", record_plan_and_materialize
    )
    updates = [
        (i, f"P{i % 3}", "L1", i % 7, 1, at(hours=i), at(hours=i)) for i in range(1400)
    ]
    assert (
        len(
            run_and_check_predictions(
                spark, job, write_source(tmp_path, stock_updates=updates)
            )
        )
        == 3
    )
    operators = re.findall(
        r"- (?:\*\(\d+\) )?(Exchange|Generate|Sort|Window|\w+Aggregate)\b", plans[0]
    )
    window_index = operators.index("Window")
    assert operators[window_index - 2 : window_index] == ["Exchange", "SortAggregate"]


@pytest.mark.parametrize("job", [estimates.stockout_risk, estimates.outflow_forecast])
def test_deduplicates_updates_without_extra_full_shuffle(spark, tmp_path, job):
    updates = [
        (i, f"P{i % 3}", "L1", i % 7, 1, at(hours=i / 4), at(hours=i / 4))
        for i in range(5000)
    ]
    source = write_source(tmp_path, stock_updates=updates + updates[::3])
    with shuffled_rows(spark) as row_counts:
        result = job(spark, source)
    assert sum(count >= len(updates) for count in row_counts) == 1
    assert_rows_equal(
        result, job(spark, write_source(tmp_path / "once", stock_updates=updates))
    )


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_edge_cases_and_single_row_tables(
    spark, odd_source, tmp_path, job
):
    single_row_tables = {
        "products": [("A", "5")],
        "listings": [("S", "Parts")],
        "stock_updates": [(1, "A", "L", 5, 1, at(days=48), at(days=48))],
    }
    for source in (odd_source, write_source(tmp_path, **single_row_tables)):
        predicted = run_and_check_predictions(spark, job, source).iloc[:, -1]
        assert (
            predicted.dtype == object
            or (np.isfinite(predicted) & (predicted >= 0)).all()
        )


@pytest.mark.parametrize(
    ("job", "table", "column", "tampered"),
    [
        (
            estimates.missing_cost_estimate,
            "products",
            "cost",
            "if(name rlike '[05]$', '77777', cost)",
        ),
        (
            estimates.product_line_classifier,
            "listings",
            "product_line",
            "if(sku rlike '[05]$', 'X', product_line)",
        ),
        (
            estimates.stockout_risk,
            "stock_updates",
            "is_active",
            "if(changed_at >= '2025-04-21', 0, is_active)",
        ),
        (
            estimates.outflow_forecast,
            "stock_updates",
            "is_active",
            "if(changed_at >= '2025-04-21', 0, is_active)",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, job, table, column, tampered
):
    df = Inputs(spark, get_data_folder("sf0.001"))[table]
    baseline_df = job(spark, {table: df})
    tampered_df = job(spark, {table: df.withColumn(column, F.expr(tampered))})
    compared_columns = baseline_df.columns[0], baseline_df.columns[-1]
    assert_rows_equal(
        tampered_df.select(*compared_columns), baseline_df.select(*compared_columns)
    )
