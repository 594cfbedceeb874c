"""Report parameters and the fixed reason labels.

Every report is computed for one ``as_of`` day. Activity counts when it lies
strictly inside the reporting window ``start_ts < t < cutoff``, where the
cutoff is 23:59:59 on the day before ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta, timezone

# The five cancellation reason labels, spelled exactly as the reports print them.
UPFRONT_REJECTION = "Upfront Rejection (HD)"
HD_STORE_REJECTION = "HD Store Rejection (Exception)"
CC_STORE_REJECTION = "C&C Store Rejection (Exception)"
CC_FREE_DELIVERY = "Click & Collect Store Rejection - Customer chose free delivery"
NOT_COLLECTED = "Ready to Collect Order Not Collected"

ALL_REASONS = (
    UPFRONT_REJECTION,
    HD_STORE_REJECTION,
    CC_STORE_REJECTION,
    CC_FREE_DELIVERY,
    NOT_COLLECTED,
)
# Store-caused cancellations are every reason except the upfront rejection.
STORE_REASONS = (HD_STORE_REJECTION, CC_STORE_REJECTION, CC_FREE_DELIVERY, NOT_COLLECTED)
UPFRONT_REASONS = (UPFRONT_REJECTION,)

# Words the reason rules compare against after trimming spaces.
CANCELLED_NOTE = "Cancelled"
ITEM_CANCELLED_STATUS = "ItemCancelled"
# Parent shipment value that marks an original shipment (as does a missing parent).
NO_PARENT_SHIPMENT = "0"


def today_utc() -> date:
    """The current UTC calendar day, the default ``as_of``."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by every report.

    ``as_of`` of ``None`` means today (UTC). ``resolve()`` pins it once so
    that all parts of one run use the same day.
    """

    as_of: date | None = None
    start_ts: datetime = datetime(2020, 6, 29, 0, 0, 0)
    delivery_store: str = "9999"
    collect_store: str = "9996"
    upfront_minutes: int = 45
    long_rows: int = 84
    short_rows: int = 28
    ly_rows: int = 52

    def resolve(self) -> "ReportConfig":
        return self if self.as_of is not None else replace(self, as_of=today_utc())

    @property
    def report_day(self) -> date:
        return self.as_of if self.as_of is not None else today_utc()

    @property
    def cutoff(self) -> datetime:
        """23:59:59 on the day before ``as_of``; exclusive upper bound."""
        return datetime.combine(self.report_day - timedelta(days=1), time(23, 59, 59))

    def with_as_of(self, as_of: date | str | None) -> "ReportConfig":
        if isinstance(as_of, str):
            as_of = date.fromisoformat(as_of)
        return replace(self, as_of=as_of)


def as_config(cfg: "ReportConfig | None" = None, as_of: date | str | None = None) -> ReportConfig:
    """Normalise the optional config and ``as_of`` arguments of the public API."""
    cfg = cfg or ReportConfig()
    if as_of is not None:
        cfg = cfg.with_as_of(as_of)
    return cfg.resolve()
