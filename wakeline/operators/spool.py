"""Build and parse spooled load batches (JSON rows joined by a delimiter), and audit their load attempts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import with_pushdown_barrier
from wakeline.functions.json_values import is_json_object
from wakeline.functions.temporal import epoch_micros
from wakeline.operators.batching import (
    BATCH_KEY,
    chunk_by_size,
    load_label,
    with_load_request,
)
from wakeline.operators.envelopes import MERGE_TYPES
from wakeline.operators.images import field, with_unwrapped_image
from wakeline.operators.ordered import (
    get_latest_by_key,
    min_fold,
    with_running_aggregates,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

# Row separator within a spooled batch.
DELIMITER = "=-=-="


def _pieces() -> Column:
    return F.split("row_data", re.escape(DELIMITER))


def _is_successful() -> Column:
    return F.col("outcome") == "success"


def build_spool_batches(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate load rows into spool batches per window and ``BATCH_KEY``, starting a new one every ``max_bytes``.

    Delimiters inside values are JSON-escaped, so that splitting recovers every row. The
    ``batch_id`` is the log position of the batch's first row.
    """
    escaped = F.replace(
        "image", F.lit(DELIMITER), F.lit(DELIMITER.replace("=", r"\u003d"))
    )
    group_keys = ["window_start", *BATCH_KEY]
    sized_rows = rows.withColumn("image", escaped).withColumn(
        "size", F.octet_length("image")
    )
    sorted_images = F.sort_array(F.collect_list(F.struct("seq", "image")))["image"]
    chunks = chunk_by_size(sized_rows, group_keys, max_bytes).groupBy(
        *group_keys, "chunk_no"
    )
    batches = chunks.agg(
        F.min("seq").alias("batch_id"),
        F.array_join(sorted_images, DELIMITER).alias("row_data"),
    )
    return batches.select("batch_id", *group_keys, "row_data")


def deduplicate_batches(spool: DataFrame) -> DataFrame:
    return spool.dropDuplicates(["batch_id"])


def split_fragments(batches: DataFrame) -> DataFrame:
    """Return one row per fragment (``piece``), numbered from 1. Like the writer, the split ignores JSON quoting."""
    fragments = batches.select(
        "*", F.posexplode(_pieces()).alias("piece_no", "piece")
    ).drop("row_data")
    return fragments.withColumn("piece_no", F.col("piece_no") + 1)


def validate_fragments(spool: DataFrame) -> DataFrame:
    """Split the deduplicated batches into fragments. ``is_valid`` marks those that are exactly one JSON object."""
    return split_fragments(deduplicate_batches(spool)).withColumn(
        "is_valid", is_json_object(F.col("piece"))
    )


def find_pending_batches(spool: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the batches with no successful load attempt, each with its ``load_label``."""
    loaded = attempts.filter(_is_successful()).select("batch_id").distinct()
    pending = deduplicate_batches(spool).join(loaded, "batch_id", "left_anti")
    return pending.withColumn(
        "load_label", load_label("batch_id", "window_start", *BATCH_KEY)
    )


def build_spool_requests(batches: DataFrame) -> DataFrame:
    """Build a load request from each labelled batch's valid fragments, verbatim. Invalid ones go in ``skipped``."""

    def validate_fragment(fragment: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("piece_no"),
            fragment.alias("piece"),
            is_json_object(fragment).alias("is_valid"),
        )

    validated = with_pushdown_barrier(
        batches, pieces=F.transform(F.coalesce(_pieces(), F.array()), validate_fragment)
    )
    valid = F.filter("pieces", lambda fragment: fragment["is_valid"])
    skipped = F.filter("pieces", lambda fragment: ~fragment["is_valid"])
    counts = {
        "row_count": F.size(valid).cast("bigint"),
        "skipped_count": F.size(skipped).cast("bigint"),
    }
    requests = with_load_request(
        validated.withColumns({**counts, "skipped": skipped}),
        valid["piece"],
        F.col("load_label"),
    )
    return requests.drop("pieces", "row_data")


def get_table_fragments(spool: DataFrame, table: str, key_field: str) -> DataFrame:
    """Return the fragments for one table, each with its row image and ``row_id``, or a ``reason`` to skip it."""
    batches = deduplicate_batches(
        spool.filter((F.col("tbl") == table) & F.col("merge_type").isin(*MERGE_TYPES))
    )
    row_id = field(key_field)
    reason = F.when(F.col("cells").isNull(), "not_object").when(
        row_id.isNull(), "no_key"
    )
    return with_unwrapped_image(split_fragments(batches), F.col("piece")).withColumns(
        {"row_id": row_id, "reason": reason}
    )


def replay_fragments(fragments: DataFrame) -> DataFrame:
    """Apply keyed fragments in load order: APPEND and MERGE upsert the row, DELETE removes it."""
    latest = get_latest_by_key(
        fragments, ["db", "row_id"], F.struct("window_start", "batch_id", "piece_no")
    )
    return latest.filter(F.col("merge_type") != "DELETE")


def audit_load_labels(spool: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify each batch as unsent, unfinished, loaded_once, or loaded_again (under more than one label)."""
    attempt_stats = attempts.groupBy("batch_id").agg(
        F.count("*").alias("attempts"),
        F.count_distinct(F.when(_is_successful(), F.col("load_label"))).alias(
            "success_labels"
        ),
        F.min(F.when(_is_successful(), F.col("started_at"))).alias("first_success_at"),
    )
    spooled = spool.select("batch_id").distinct().withColumn("in_spool", F.lit(True))
    success_label_count = F.col("success_labels")
    load_status = (
        F.when(F.col("attempts") == 0, "unsent")
        .when(success_label_count == 0, "unfinished")
        .when(success_label_count == 1, "loaded_once")
        .otherwise("loaded_again")
    )
    batches = spooled.join(attempt_stats, "batch_id", "full").fillna(
        {"in_spool": False, "attempts": 0, "success_labels": 0}
    )
    return batches.withColumn("verdict", load_status)


def find_out_of_order_batches(spool: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find batches loaded after a newer batch of the same table, using a running minimum to avoid a self-join."""
    successes = attempts.filter(_is_successful()).groupBy("batch_id")
    load_times = successes.agg(
        F.min("started_at").alias("first_loaded_at"),
        F.max("started_at").alias("last_loaded_at"),
    )
    loaded = deduplicate_batches(
        spool.select("batch_id", "db", "tbl", "window_start")
    ).join(load_times, "batch_id")
    loaded = materialize(
        loaded.withColumn("window", epoch_micros(F.col("window_start")))
    )
    with_running_min = with_running_aggregates(
        loaded,
        ["db", "tbl"],
        "window",
        after={"overtaken_at": min_fold(F.col("first_loaded_at"))},
    )
    return with_running_min.filter(
        F.col("overtaken_at") < F.col("last_loaded_at")
    ).drop("window", "first_loaded_at")


def fit_load_time_regression(
    spool: DataFrame, attempts: DataFrame, test_start: Column
) -> DataFrame:
    """Fit a least-squares regression of load time on kilobytes per merge type, and report its RMSE on later loads.

    A single aggregation computes both, since a linear model's mean squared error follows from the test set's moments.
    """
    size = F.zeroifnull(F.octet_length("row_data")).alias("size")
    sizes = prepare_lookup_side(
        deduplicate_batches(spool.select("batch_id", "merge_type", size))
    )
    samples = attempts.filter(_is_successful() & F.col("load_ms").isNotNull()).join(
        sizes, "batch_id"
    )
    is_test = F.col("started_at") >= test_start
    kilobytes = F.col("size") / 1024
    millis = F.col("load_ms").cast("double")
    train_x = F.when(~is_test, kilobytes)
    test_x = F.when(is_test, kilobytes)
    test_y = F.when(is_test, millis)

    can_fit = F.min(train_x) < F.max(train_x)
    intercept = F.when(can_fit, F.regr_intercept(millis, train_x))
    slope = F.when(can_fit, F.regr_slope(millis, train_x))
    bias = F.avg(test_y) - intercept - slope * F.avg(test_x)
    residual_variance = (
        F.var_pop(test_y)
        - 2 * slope * F.covar_pop(test_x, test_y)
        + slope * slope * F.var_pop(test_x)
    )
    return samples.groupBy("merge_type").agg(
        F.count(train_x).alias("train_rows"),
        F.count(test_x).alias("test_rows"),
        intercept.alias("base_ms"),
        slope.alias("ms_per_kb"),
        F.sqrt(bias * bias + F.greatest(residual_variance, F.lit(0.0))).alias(
            "test_rmse"
        ),
    )


def compute_load_watermarks(spool: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each table's watermark, the last window up to which every batch is loaded, and batch counts past it.

    The latest loaded window would be misleading, because a single delayed batch leaves a gap before it.
    """
    loaded = (
        attempts.filter(_is_successful())
        .select("batch_id", F.lit(True).alias("is_loaded"))
        .distinct()
    )
    batches = deduplicate_batches(spool.select("batch_id", "db", "tbl", "window_start"))
    batches = materialize(batches.join(loaded, "batch_id", "left"))
    window = F.col("window_start")
    is_pending = F.col("is_loaded").isNull()
    earliest_pending = (
        batches.filter(is_pending)
        .groupBy("db", "tbl")
        .agg(F.min(window).alias("pending_since"))
    )
    is_complete = F.coalesce(window < F.col("pending_since"), F.lit(True))
    return (
        batches.join(prepare_lookup_side(earliest_pending), ["db", "tbl"], "left")
        .groupBy("db", "tbl")
        .agg(
            F.max(F.when(is_complete, window)).alias("complete_through"),
            F.min("pending_since").alias("pending_since"),
            F.count_if(is_pending).alias("pending_batches"),
            F.count_if(~is_pending & ~is_complete).alias("loaded_ahead"),
        )
    )
