"""Shuffle volume tests for the large jobs with broadcast joins disabled, using synthetic sales."""

import random
import uuid
from collections.abc import Callable
from datetime import date

import pytest

from tests.builders import change, make_sale, write_tables
from tests.compare import assert_same_rows, run_sql_definition
from undersold.catalog import all_queries
from undersold.session import MAX_BROADCAST_BYTES

NUM_HOMES = 3_000
NUM_SALES = 3 * NUM_HOMES


@pytest.fixture(scope="module")
def register(tmp_path_factory) -> str:
    """Write three sales per home, with a few forced sales, address variants and updates."""
    rng, sales = random.Random(6), []
    for n in range(NUM_HOMES):
        street = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=12))
        address = {"paon": str(n % 300), "street": street, "postcode": f"LS{n} 1AA"}
        address_variant = address | {"street": f"{street}S"} if n % 20 == 0 else address
        sales += [
            make_sale("A", "2005-01-15", 50_000, **address),
            make_sale("A", "2010-01-15", 90_000, **address),
            make_sale(
                "B" if n % 30 == 0 else "A", "2015-01-15", 80_000, **address_variant
            ),
        ]
    changed_sales = rng.sample(sales, 300)
    return write_tables(
        tmp_path_factory.mktemp("register"),
        price_paid=sales,
        price_paid_updates=[
            change(n, 1 + n % 3, "CD"[n % 2], sale | {"price": 85_000})
            for n, sale in enumerate(changed_sales)
        ],
        hpi_monthly=[
            (date(year, 1, 1), "england", *[100.0] * 6) for year in (2005, 2010, 2015)
        ],
        postcode_areas=[("LS", "Leeds", "England")],
    )


@pytest.fixture
def run(spark, configure, register) -> Callable[[str], tuple]:
    """Provide a function that runs a query and returns its result and shuffled row count."""
    configure(MAX_BROADCAST_BYTES, 4_096)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_shuffle_count(name: str) -> tuple:
        sc.addJobTag(job_tag)
        try:
            result = all_queries()[name](spark, register).toArrow()
        finally:
            sc.removeJobTag(job_tag)
        jvm_context = sc._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusTracker().getJobIdsForTag(job_tag)
        stages = {
            stage
            for job in jobs
            for stage in sc.statusTracker().getJobInfo(job).stageIds
        }
        # Spark evicts skipped stages first in long sessions. They wrote no shuffle records.
        retained_stages = filter(sc.statusTracker().getStageInfo, stages)
        attempts = map(jvm_context.statusStore().lastStageAttempt, retained_stages)
        return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)

    return run_with_shuffle_count


def test_similar_addresses_are_not_shuffled_once_per_segment(run):
    pairs, shuffled_rows = run("similar_address_pairs")
    assert pairs["distance"].to_pylist() == [1] * (NUM_HOMES // 20)
    assert NUM_HOMES < shuffled_rows < 6 * NUM_HOMES


def test_incremental_refresh_shuffles_all_sales_only_on_write(run, register):
    differences, shuffled_rows = run("discounts_incremental_refresh")
    assert differences.num_rows > 0
    assert_same_rows(
        differences, run_sql_definition(register, "discounts_incremental_refresh")
    )
    assert NUM_SALES < shuffled_rows < 2 * NUM_SALES


def test_release_summary_shuffles_only_ids_for_unchanged_ordinary_histories(
    run, register
):
    summary, shuffled_rows = run("discount_summary_by_release")
    assert summary.num_rows == 3
    assert_same_rows(
        summary, run_sql_definition(register, "discount_summary_by_release")
    )
    assert NUM_SALES < shuffled_rows < 1.5 * NUM_SALES


def test_address_linking_does_not_shuffle_unrelated_sales(run, register):
    summary, shuffled_rows = run("linked_address_summary")
    assert summary["recovered_count"].to_pylist() == [NUM_HOMES // 60]
    assert_same_rows(summary, run_sql_definition(register, "linked_address_summary"))
    assert NUM_HOMES < shuffled_rows < 2.5 * NUM_SALES
