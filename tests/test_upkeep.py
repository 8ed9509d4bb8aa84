"""Tests for invariants of the persisted catalog and the copy duration model."""

from spoolway.jobs.upkeep import update_history
from spoolway.operators import copy_times
from spoolway.operators.inventory import merge_polls
from spoolway.sources.tables import load_table
from tests.helpers import assert_same_rows


def test_catalog_is_independent_of_poll_batching_and_duplicates(
    spark, test_data_dir, out
):
    listings_df = load_table(spark, f"{test_data_dir}/sf0.001", "dir_listings")
    for day in (4, 4, 5, 6, 5):
        history_df = update_history(listings_df.where(f"day(polled_at) = {day}"), out)
    assert_same_rows(history_df.collect(), merge_polls(None, listings_df).collect())


def test_predictions_do_not_depend_on_label_column(spark, test_data_dir):
    copies_df = copy_times.get_successful_copies(
        load_table(spark, f"{test_data_dir}/sf0.001", "transfer_log")
    )
    model = copy_times.fit(copies_df.where("day(finished_at) < 6"))
    test_df = copies_df.where("day(finished_at) = 6")
    masked_df = test_df.selectExpr("* EXCEPT (elapsed_ms)", "0L AS elapsed_ms")
    expected_df, actual_df = (
        copy_times.predict(model, df).select("log_id", "predicted_ms")
        for df in (test_df, masked_df)
    )
    assert_same_rows(expected_df.collect(), actual_df.collect())


def test_model_fits_single_training_example(spark, test_data_dir):
    copies_df = copy_times.get_successful_copies(
        load_table(spark, f"{test_data_dir}/sf0.001", "transfer_log")
    )
    train_df = copies_df.orderBy("log_id").limit(1)
    (row,) = copy_times.predict(copy_times.fit(train_df), train_df).collect()
    assert abs(row.predicted_ms - row.elapsed_ms) < 1e-6
