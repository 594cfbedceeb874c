"""Order-cancellation analytics on Spark.

Classifies cancelled order lines by reason and reports daily cancelled value
against trailing baselines, cancelled orders as a share of orders created or
packed, and fiscal-week totals beside the previous year's.
"""

from rescind.config import ReportConfig

__all__ = ["ReportConfig"]
