"""The cancellation reason rules.

Three rules select cancelled order lines and label them:

* home delivery (store ``9999``): an upfront rejection when the distribution
  order was created under 45 minutes after the customer ordered and the line
  is on an original shipment, otherwise a store rejection;
* click and collect (store ``9996``): a store rejection when the change note
  says ``Cancelled``, otherwise the customer chose free delivery;
* not collected (any store): cancelled after units were made ready.

The not-collected rule overlaps the other two, so one line can yield two rows
with its cost in both. ``cancellation_lines`` evaluates all three rules in
one pass over the order lines and explodes the matching labels, instead of
scanning the lines once per rule and concatenating the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rescind import config as C
from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X

LINE_COLUMNS = ["external_order_id", "cost", "cancelled_date", "return_reason"]


# Rule predicates -------------------------------------------------------------


def delivery_rule(cfg: ReportConfig) -> Column:
    """Cancelled home-delivery lines: the delivery store, created in window, cancelled before cutoff."""
    return (
        (F.col("str_id") == F.lit(cfg.delivery_store))
        & X.in_window("do_created", cfg.start_ts, cfg.cutoff)
        & X.before_cutoff("do_cancelled", cfg.cutoff)
    )


def collect_rule(cfg: ReportConfig) -> Column:
    """Cancelled click-and-collect lines: the collect store, created in window, cancelled before cutoff."""
    return (
        (F.col("str_id") == F.lit(cfg.collect_store))
        & X.in_window("do_created", cfg.start_ts, cfg.cutoff)
        & X.before_cutoff("do_cancelled", cfg.cutoff)
    )


def not_collected_rule(cfg: ReportConfig) -> Column:
    """Lines of any store cancelled in window after units were made ready for collection."""
    return (
        X.in_window("do_cancelled", cfg.start_ts, cfg.cutoff)
        & X.trimmed_equals("ship_status", C.ITEM_CANCELLED_STATUS)
        & X.positive("quantity_ready_to_collect")
    )


def rejected_upfront(cfg: ReportConfig) -> Column:
    """Whether a delivery line was turned down at once: created soon after the order, on an original shipment."""
    soon = X.minutes_crossed("order_date", "do_created") < F.lit(cfg.upfront_minutes)
    return soon & X.no_parent_shipment("parent_shipment_id")


def delivery_reason(cfg: ReportConfig) -> Column:
    """Upfront rejection or store rejection; an unknown condition takes the store rejection."""
    return F.when(rejected_upfront(cfg), F.lit(C.UPFRONT_REJECTION)).otherwise(F.lit(C.HD_STORE_REJECTION))


def collect_reason() -> Column:
    """Store rejection when the trimmed note is ``Cancelled``, else free delivery (null text too)."""
    return F.when(X.trimmed_equals("modification_description", C.CANCELLED_NOTE), F.lit(C.CC_STORE_REJECTION)).otherwise(
        F.lit(C.CC_FREE_DELIVERY)
    )


def _line_shape() -> list[Column]:
    return [
        F.col("external_order_id"),
        X.line_cost("unit_price", "quantity").alias("cost"),
        X.day_of("do_cancelled").alias("cancelled_date"),
    ]


# Single rules ------------------------------------------------------------------


def classify_home_delivery(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Cancelled home-delivery lines labelled upfront or store rejection."""
    cfg = as_config(cfg)
    return items.where(delivery_rule(cfg)).select(*_line_shape(), delivery_reason(cfg).alias("return_reason"))


def upfront_rejections(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """The upfront rejections among ``cancellation_lines``, from the delivery store's lines alone."""
    cfg = as_config(cfg)
    return items.where(delivery_rule(cfg) & rejected_upfront(cfg)).select(
        *_line_shape(), F.lit(C.UPFRONT_REJECTION).alias("return_reason")
    )


def classify_click_collect(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Cancelled click-and-collect lines labelled store rejection or free delivery."""
    cfg = as_config(cfg)
    return items.where(collect_rule(cfg)).select(*_line_shape(), collect_reason().alias("return_reason"))


def classify_not_collected(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Lines of any store cancelled after units were made ready for collection."""
    cfg = as_config(cfg)
    return items.where(not_collected_rule(cfg)).select(*_line_shape(), F.lit(C.NOT_COLLECTED).alias("return_reason"))


# All rules in one pass -------------------------------------------------------------

HOME_DELIVERY_BRANCH = "home_delivery"
CLICK_COLLECT_BRANCH = "click_collect"
NOT_COLLECTED_BRANCH = "not_collected"


def _matches(cfg: ReportConfig) -> Column:
    """Array of (reason, branch) for each rule a line meets: 0, 1 or 2 entries."""

    def entry(reason: Column, branch: str) -> Column:
        return F.struct(reason.alias("return_reason"), F.lit(branch).alias("branch"))

    return F.array_compact(
        F.array(
            F.when(delivery_rule(cfg), entry(delivery_reason(cfg), HOME_DELIVERY_BRANCH)),
            F.when(collect_rule(cfg), entry(collect_reason(), CLICK_COLLECT_BRANCH)),
            F.when(not_collected_rule(cfg), entry(F.lit(C.NOT_COLLECTED), NOT_COLLECTED_BRANCH)),
        )
    )


def any_rule(cfg: ReportConfig) -> Column:
    """Whether a line meets one of the rules; null where that is unknown."""
    return delivery_rule(cfg) | collect_rule(cfg) | not_collected_rule(cfg)


def _classified(items: DataFrame, cfg: ReportConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    # Every rule needs a cancellation time before the cutoff. Stating that on
    # its own lets it reach the Parquet scan, which then skips uncancelled lines.
    return (
        items.where(X.before_cutoff("do_cancelled", cfg.cutoff) & any_rule(cfg))
        .select(*keep, *_line_shape(), F.explode(_matches(cfg)).alias("m"))
    )


def cancellation_lines(items: DataFrame, cfg: ReportConfig | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every cancelled line with its reason, cost and date: the input of all reports.

    The bag union of the three rules. A line meeting the not-collected rule and
    a store rule yields two rows; repeated input rows stay repeated. ``keep``
    names extra item columns to carry in front (such as the line id).
    """
    cfg = as_config(cfg)
    return _classified(items, cfg, keep).select(
        *keep, "external_order_id", "cost", "cancelled_date", F.col("m.return_reason").alias("return_reason")
    )


def lines_with_first_as_of(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """``cancellation_lines`` of ``cfg.as_of`` with ``first_as_of``: the earliest run producing each row.

    A later ``as_of`` only moves the cutoff, and every rule bounds its times
    by the cutoff alone (the reason itself never depends on it). So a row of
    the latest run is produced by an earlier run exactly when the times its
    rule bounds by the cutoff lie before that run's cutoff: creation and
    cancellation for the two store rules, cancellation for not collected.
    The rows of any earlier ``as_of`` are those with ``first_as_of <= as_of``.
    """
    cfg = as_config(cfg)
    bounded = F.when(
        F.col("m.branch") == F.lit(NOT_COLLECTED_BRANCH), F.col("do_cancelled")
    ).otherwise(F.greatest("do_created", "do_cancelled"))
    return _classified(items, cfg, keep=("do_created", "do_cancelled")).select(
        *LINE_COLUMNS[:3],
        F.col("m.return_reason").alias("return_reason"),
        X.first_as_of_after(bounded).alias("first_as_of"),
    )


def union_all_branches(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """The three rules' rows with the rule each came from, keeping duplicates.

    Dropping ``branch`` gives exactly ``cancellation_lines``.
    """
    cfg = as_config(cfg)
    return _classified(items, cfg).select(
        "external_order_id",
        "cost",
        "cancelled_date",
        F.col("m.return_reason").alias("return_reason"),
        F.col("m.branch").alias("branch"),
    )


def union_of_rules(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """The literal concatenation of the three single-rule outputs (three scans).

    Kept to show that the one-pass ``cancellation_lines`` returns the same bag.
    """
    cfg = as_config(cfg)
    return (
        classify_home_delivery(items, cfg)
        .unionByName(classify_click_collect(items, cfg))
        .unionByName(classify_not_collected(items, cfg))
    )


def case_classify(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Both two-way reason labels for every line, with no store or date filter."""
    cfg = as_config(cfg)
    return items.select(
        "store_order_item_id",
        delivery_reason(cfg).alias("delivery_reason"),
        collect_reason().alias("collect_reason"),
    )


def filter_reason_in(lines: DataFrame, reasons=C.STORE_REASONS) -> DataFrame:
    """Cancellation lines whose reason is exactly one of ``reasons``."""
    return lines.where(F.col("return_reason").isin(list(reasons)))


def filter_reason_not_in(lines: DataFrame, reasons=C.UPFRONT_REASONS) -> DataFrame:
    """Cancellation lines whose reason is none of ``reasons``."""
    return lines.where(~F.col("return_reason").isin(list(reasons)))
