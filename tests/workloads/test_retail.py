import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import nulls_last, rows, write_text_files, watching_stored_plans
from tidemill.sources.datasets import SCHEMAS, load
from tidemill.sources.formats import from_rows
from tidemill.workloads.retail import cleaning, jobs
from tidemill.workloads.retail.queries import retail_random_sample

HEADER = (
    "Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,"
    "Payment Method,Location,Transaction Date,Discount Applied"
)
SALE_SCHEMA = "category string, item string, price_per_unit double, quantity double, total_spent double"


def divide_half_up(total, divisor, scale):
    if total is None or not divisor:
        return None
    quotient = Decimal(str(total)) / Decimal(str(divisor))
    return float(quotient.quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def reference_repair_sales(sales):
    repaired = []
    for category, item, price, quantity, total in sales:
        if item is None and None not in (category, price):
            candidate_items = (
                sale[1] for sale in sales if (sale[0], sale[2]) == (category, price)
            )
            item = min(filter(None, candidate_items), default=None)
        quantity = divide_half_up(total, price, 0) if quantity is None else quantity
        price = divide_half_up(total, quantity, 2) if price is None else price
        repaired.append((category, item, price, quantity, total))
    return repaired


@pytest.mark.usefixtures("either_path")
def test_repairs_match_reference_after_one_pass_and_at_convergence(spark):
    rng = random.Random(5)
    choices = (
        [None, *"abcdefghijklmnop"],
        [None, None, None, "x", "y", "z"],
        [None, None, 0.0, 0.2, 1.01],
        [None, 0.0, -1.0, 2.0],
        [None, 0.3, 0.4, 2.01],
    )
    records = [tuple(map(rng.choice, choices)) for _ in range(500)]
    first_pass = converged = reference_repair_sales(records)
    while (next_pass := reference_repair_sales(converged)) != converged:
        converged = next_pass
    assert converged != first_pass

    sales = from_rows(spark, records, SALE_SCHEMA)
    assert rows(cleaning.repair_sales(sales)) == sorted(first_pass, key=nulls_last)
    assert rows(cleaning.repair_until_stable(sales)) == sorted(
        converged, key=nulls_last
    )


def test_job_writes_all_output_tables_from_csv(spark, table, tmp_path):
    lines = [
        HEADER,
        'T1,C1,Toys,"Kite, red",2.5,2,5,Cash,Web,2025-06-16,yes',
        "T2,C2,Toys,None,2.5,,10,Card,Web,2025-06-15,",
        "T3,C2,Toys,,,1,NaN,Card,Shop,soon,no",
        "T4,C1,Food,Tea,,4,1,Cash,Shop,2024-01-01,0",
    ]
    folder = write_text_files(tmp_path / "csv", {"sales.csv": lines})
    plans = []
    with watching_stored_plans(plans.append):
        jobs.report_sales(spark, folder, str(tmp_path))
    assert sum(plan.text.count("/clean/") for plan in plans) == 2
    assert rows(
        table("clean").read(), "item", "price_per_unit", "quantity", "day_of_week"
    ) == [
        ("Kite, red", 2.5, 2.0, "Monday"),
        ("Kite, red", 2.5, 4.0, "Sunday"),
        ("Tea", 0.25, 4.0, "Monday"),
    ]
    assert rows(table("dropped").read()) == [(4, 3, 1, 0.25)]
    profile = rows(table("null_profile").read())
    assert {("typed", "item", 2, None, 4), ("typed", "total_spent", 0, 1, 4)} <= set(
        profile
    )
    assert rows(
        table("reports").read().filter("place = 1"), "report", "label", "amount"
    ) == [
        ("spend_by_month", "January", 1.0),
        ("spend_by_weekday", "Monday", 3.0),
        ("ticket_by_location", "Web", 7.5),
        ("ticket_by_payment", "Card", 10.0),
        ("top_categories", "Toys", 6.0),
        ("top_customers", "C2", 10.0),
    ]


@pytest.mark.parametrize("extra", ["price_per_unit", "Note,NOTE", "Item"])
def test_rejects_colliding_column_names(spark, tmp_path, extra):
    folder = write_text_files(tmp_path / "csv", {"sales.csv": [f"{HEADER},{extra}"]})
    with pytest.raises(ValueError, match="collide"):
        jobs.report_sales(spark, folder, str(tmp_path))


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    swapped = HEADER.replace("Quantity,Total Spent", "Total Spent,Quantity")
    sale = "T1,C1,Toys,Kite,2.5,2,5,Cash,Web,2025-06-16,yes"
    folder = write_text_files(
        tmp_path / "csv", {"a.csv": [HEADER, sale], "b.csv": [swapped, sale]}
    )
    with pytest.raises(Exception, match="header does not conform"):
        jobs.report_sales(spark, folder, str(tmp_path))


@pytest.fixture(params=["typical", "copies"])
def data_dir(request, spark, data_root, tmp_path):
    """Return the sampling input directory. "copies" is half identical sales, half all-null rows."""
    if request.param == "typical":
        return str(data_root / "sf0.1")
    duplicates = from_rows(
        spark, [["x"] * 11, [None] * 11] * 4_000, SCHEMAS["retail_transactions"]
    )
    duplicates.write.parquet(str(tmp_path / "retail_transactions.parquet"))
    return str(tmp_path)


def test_sample_is_deterministic_and_proportional_per_category(spark, data_dir):
    sales = rows(load(spark, data_dir, "retail_transactions"))
    sample = rows(retail_random_sample(spark, data_dir))
    assert sample == rows(retail_random_sample(spark, data_dir))
    assert Counter(sample) <= Counter(sales)
    sample_counts = Counter(category for _, _, category, *_ in sample)
    for category, size in Counter(category for _, _, category, *_ in sales).items():
        assert abs(sample_counts[category] - size / 100) <= 3 + math.sqrt(size) / 2
