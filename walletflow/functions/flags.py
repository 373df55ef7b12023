"""The suspicious-payment flag."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from walletflow.schemas import INTERNATIONAL_AMOUNT, INTERNATIONAL_TYPE, LARGE_AMOUNT


def suspicious(amount: Column, transaction_type: Column,
               large: float = LARGE_AMOUNT, international: float = INTERNATIONAL_AMOUNT) -> Column:
    """True when ``amount > large``, or the type is exactly INTERNATIONAL and
    ``amount > international``; false otherwise (never null for known inputs).

    Comparisons are strict and ignore currency and status. Pass the amount
    before it is rounded to the stored scale.
    """
    large_c = F.lit(large).cast("decimal(38,18)")
    intl_c = F.lit(international).cast("decimal(38,18)")
    rule = (amount > large_c) | ((transaction_type == F.lit(INTERNATIONAL_TYPE)) & (amount > intl_c))
    return F.coalesce(rule, F.lit(False))
