"""The one-pass reason rules against a plain-Python statement of them, on generated odd lines.

Every line is made up by the generator: padded and mixed-case words, tabs and
no-break spaces, missing values, the 1900 sentinel, and times on both sides of
the window bounds.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rescind import config as C
from rescind.config import ReportConfig
from rescind.operators import classify
from rescind.sources import schemas

AS_OF = date(2021, 3, 10)
CFG = ReportConfig(as_of=AS_OF)
CUTOFF = datetime(2021, 3, 9, 23, 59, 59)
START = datetime(2020, 6, 29)

times = st.one_of(
    st.none(),
    st.sampled_from(
        [START, START + timedelta(microseconds=1), CUTOFF, CUTOFF - timedelta(microseconds=1),
         CUTOFF + timedelta(microseconds=500000), datetime(1900, 1, 1), datetime(2021, 3, 9, 23, 15, 30)]
    ),
    st.datetimes(min_value=datetime(2020, 6, 1), max_value=datetime(2021, 3, 12)),
)
words = st.sampled_from(
    [None, "ItemCancelled", " ItemCancelled ", "itemcancelled", "\tItemCancelled", "ItemCancelled ",
     "Cancelled", "Cancelled ", "\tCancelled", "cancelled", "Delivered", "ReadyToCollect", ""]
)
stores = st.sampled_from([None, "9999", "9996", " 9999", "1001", "8998"])
parents = st.sampled_from([None, "0", " 0", "00", "12345"])
quantities = st.one_of(st.none(), st.integers(min_value=-2, max_value=5))
prices = st.one_of(st.none(), st.decimals(min_value=Decimal("0.00"), max_value=Decimal("999.99"), places=2))


@st.composite
def item(draw, i):
    created = draw(times)
    order = draw(st.one_of(st.none(), st.just(created), times)) if created else draw(times)
    if created and draw(st.booleans()):
        order = created - timedelta(seconds=draw(st.integers(min_value=-600, max_value=5400)))
    return (
        i, 7000 + i, f"W{draw(st.integers(min_value=0, max_value=30)):011d}", 1, draw(stores), "SKU00000001",
        order, created or START + timedelta(days=1), draw(times), draw(parents), draw(words), draw(words),
        draw(quantities), draw(quantities), draw(prices), datetime(2021, 1, 1),
    )


def minutes(a: datetime, b: datetime) -> int:
    floor = datetime(1970, 1, 1)
    return (b - floor) // timedelta(minutes=1) - (a - floor) // timedelta(minutes=1)


def expected(rows):
    out = []
    for r in rows:
        (_, _, order_id, _, store, _, order_date, created, cancelled, parent, note, status, qty, ready, price, _) = r
        cost = price * qty if price is not None and qty is not None else None
        day = cancelled.date() if cancelled else None
        in_window = created is not None and START < created < CUTOFF and cancelled is not None and cancelled < CUTOFF
        if store == "9999" and in_window:
            upfront = order_date is not None and minutes(order_date, created) < 45 and parent in (None, "0")
            out.append((order_id, cost, day, C.UPFRONT_REJECTION if upfront else C.HD_STORE_REJECTION))
        if store == "9996" and in_window:
            store_rejection = note is not None and note.strip(" ") == "Cancelled"
            out.append((order_id, cost, day, C.CC_STORE_REJECTION if store_rejection else C.CC_FREE_DELIVERY))
        if (
            cancelled is not None and START < cancelled < CUTOFF
            and status is not None and status.strip(" ") == "ItemCancelled"
            and ready is not None and ready > 0
        ):
            out.append((order_id, cost, day, C.NOT_COLLECTED))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_rules_match_plain_python(spark, data):
    rows = [data.draw(item(i)) for i in range(data.draw(st.integers(min_value=1, max_value=60)))]
    df = spark.createDataFrame(rows, schemas.ORDER_ITEMS)
    got = [tuple(r) for r in classify.cancellation_lines(df, CFG).collect()]
    assert _sorted(got) == _sorted(expected(rows))
