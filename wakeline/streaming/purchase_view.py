"""A materialized view joining purchases, buyers and line items, updated incrementally from the raw change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.json_values import may_contain_string
from wakeline.location import Location
from wakeline.operators.as_of import lookup_as_of
from wakeline.operators.capture import create_database_lookup
from wakeline.operators.envelopes import ROW, SCHEMA, decode_lines
from wakeline.operators.images import field, parse_stored_images
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.schema_events import filter_table_definitions
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.operators.writes import WRITE_KEY, to_writes, with_row_keys
from wakeline.sinks.keyed import KeyedTable, build_database_layout
from wakeline.streaming.job import StreamJob
from wakeline.streaming.ordered_log import LINE_COLUMNS, OrderedLog
from wakeline.workspace import materialize

PURCHASE, BUYER, LINE = TABLES = ("purchase", "buyer", "purchase_line")
_VIEW_KEY = ["db", "row_key"]


def _is_table(table: str) -> Column:
    return F.col("tbl") == table


def _build_view_input_columns() -> list[Column]:
    """Build the view's input columns. ``link`` is the foreign key: purchase to buyer, or line item to purchase."""
    amount = field("qty", "int") * field("price", "decimal(10,2)")
    return [
        F.when(_is_table(PURCHASE), field("buyer_id"))
        .when(_is_table(LINE), field("purchase_id"))
        .alias("link"),
        F.when(_is_table(PURCHASE), field("state")).alias("state"),
        F.when(_is_table(BUYER), field("name")).alias("buyer_name"),
        F.when(_is_table(BUYER), field("tier")).alias("buyer_tier"),
        F.when(_is_table(LINE), amount).alias("amount"),
    ]


def _select_keys(df: DataFrame, table: str, key: str = "row_key") -> DataFrame:
    """Select ``(db, tbl, row_key)`` keys for ``table``, using column ``key`` as the row key."""
    return df.select("db", F.lit(table).alias("tbl"), F.col(key).alias("row_key"))


def _filter_by_foreign_key(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    return df.join(
        parent_keys.select("db", F.col("row_key").alias("link")),
        ["db", "link"],
        "left_semi",
    )


def _build_view_rows(df: DataFrame) -> DataFrame:
    """Build a view row for each purchase in ``df``, keeping deleted purchases as tombstones."""
    live_df = df.filter(~F.col("is_delete"))
    buyers = live_df.filter(_is_table(BUYER)).select(
        "db", F.col("row_key").alias("link"), "buyer_name", "buyer_tier"
    )
    line_totals = live_df.filter(_is_table(LINE)).groupBy(
        "db", F.col("link").alias("row_key")
    )
    line_totals = line_totals.agg(
        F.count("*").alias("line_count"),
        F.sum("amount").cast("decimal(30,2)").alias("line_amount"),
    )
    purchases = df.filter(_is_table(PURCHASE)).select(
        *_VIEW_KEY, "is_delete", "state", "link"
    )
    joined_df = (
        purchases.join(line_totals, _VIEW_KEY, "left")
        .join(buyers, ["db", "link"], "left")
        .fillna(0, ["line_count"])
    )
    return joined_df.select(
        *_VIEW_KEY,
        "is_delete",
        "state",
        "buyer_name",
        "buyer_tier",
        "line_count",
        "line_amount",
    )


def _get_affected_rows(versions: DataFrame, writes: DataFrame) -> DataFrame:
    """Return all versions of the purchases affected by ``writes``, and of their buyers and line items.

    Superseded versions are included, so reassigning a line item also updates its previous purchase.
    """
    foreign_keys = materialize(
        versions.filter(~_is_table(BUYER)).select(*WRITE_KEY, "link")
    )
    purchases = foreign_keys.filter(_is_table(PURCHASE))
    line_items = foreign_keys.filter(_is_table(LINE))
    changed_keys = prepare_lookup_side(writes.select(*WRITE_KEY).distinct())
    affected_keys = prepare_lookup_side(
        _select_keys(writes.filter(_is_table(PURCHASE)), PURCHASE)
        .union(
            _select_keys(
                _filter_by_foreign_key(
                    purchases, changed_keys.filter(_is_table(BUYER))
                ),
                PURCHASE,
            )
        )
        .union(
            _select_keys(
                line_items.join(changed_keys, list(WRITE_KEY), "left_semi"),
                PURCHASE,
                "link",
            )
        )
        .distinct()
    )
    affected_purchases = purchases.join(affected_keys, list(WRITE_KEY), "left_semi")
    affected_items = _filter_by_foreign_key(line_items, affected_keys)
    required_keys = (
        _select_keys(affected_purchases, PURCHASE)
        .union(_select_keys(affected_purchases, BUYER, "link"))
        .union(_select_keys(affected_items, LINE))
        .distinct()
    )
    return versions.join(
        prepare_lookup_side(required_keys), list(WRITE_KEY), "left_semi"
    )


class PurchaseViewJob(StreamJob):
    """Recomputes only the purchases affected by each batch, either directly or through a buyer or line item.

    Foreign keys never cross databases, so the rows and the view are partitioned by database and each batch
    reads only the partitions it affects.
    """

    def __init__(self, output: Location, progress: Location | None = None):
        super().__init__(output, progress)
        self._log = OrderedLog(output / "journal")
        self._rows = KeyedTable(
            output / "rows",
            lambda df: get_latest_by_key(df, WRITE_KEY, "seq"),
            build_database_layout("row_key"),
        )
        self._view = KeyedTable(
            output / "view",
            lambda df: get_latest_by_key(df, _VIEW_KEY, "joined_in"),
            build_database_layout("row_key"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = decode_lines(
            stream_df.filter(
                may_contain_string(F.col("payload"), "historyRecord", *TABLES)
            )
        )
        shape = F.col("shape")
        return lines.filter(
            (shape == SCHEMA) | ((shape == ROW) & F.col("tbl").isin(*TABLES))
        ).select(*LINE_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.add(batch_df, batch_id)
        bindings = self._key_columns(batch_id)
        pending = self._log.due(
            batch_id, self._key_columns(batch_id - 1) if batch_id else None, bindings
        )
        bound_df = lookup_as_of(
            parse_stored_images(pending.lines), bindings, ["db", "tbl"], "binding"
        )
        writes = to_writes(
            with_row_keys(bound_df, "binding"), *_build_view_input_columns()
        )
        if batch_id == 0:
            self._rows.merge(writes, batch_id)
            self._view.replace(
                _build_view_rows(self._rows.read(batch_id)).withColumn(
                    "joined_in", F.lit(batch_id)
                ),
                batch_id,
            )
            return

        writes = materialize(writes)
        rebuilt_dbs = create_database_lookup(self.output.spark, pending.discard)

        def exclude_rebuilt_dbs(stored_df: DataFrame) -> DataFrame:
            return stored_df.filter(~F.col("db").isin(pending.discard))

        self._rows.merge(writes, batch_id, exclude_rebuilt_dbs, rebuilt_dbs)
        versions = exclude_rebuilt_dbs(
            self._rows.read_folders_of(writes, batch_id - 1)
        ).unionByName(writes)
        affected_rows = materialize(
            get_latest_by_key(_get_affected_rows(versions, writes), WRITE_KEY, "seq")
        )
        self._view.merge(
            _build_view_rows(affected_rows).withColumn("joined_in", F.lit(batch_id)),
            batch_id,
            exclude_rebuilt_dbs,
            rebuilt_dbs,
        )

    def _key_columns(self, max_batch_id: int) -> DataFrame:
        key_columns = F.when(F.size("key_columns") > 0, F.col("key_columns"))
        table_definitions = filter_table_definitions(
            self._log.table_changes(max_batch_id)
        )
        return table_definitions.filter(F.col("tbl").isin(*TABLES)).withColumn(
            "binding", key_columns
        )

    def view(self) -> DataFrame:
        return (
            self._view.read().filter(~F.col("is_delete")).drop("is_delete", "joined_in")
        )
