"""End-of-day market analytics on PySpark: from raw quotes to returns, risk and portfolios."""

from closebell.study import Study

__all__ = ["Study"]
