"""Replenishment formulas as Column expressions.

Every parameter may be a number or a Column, so one formula serves a single
policy, a policy per class and a sweep over many scenarios in one job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import (OVERSTOCK_EOQ_MULTIPLE, STATUS_CRITICAL, STATUS_OPTIMAL,
                              STATUS_WARNING, STOCKOUT_MARGIN, STOCKOUT_PROTECTION_DAYS)
from shelfcast.functions.numeric import col_or_lit

DAYS_PER_YEAR = 365


def safety_stock(mean: Column, std: Column, lead_time, lead_time_std, z) -> Column:
    """ceil(z * sqrt(LT * std^2 + mean^2 * LTstd^2)): demand and lead-time uncertainty combined."""
    lt, lts, zc = col_or_lit(lead_time), col_or_lit(lead_time_std), col_or_lit(z)
    var = lt * std * std + mean * mean * lts * lts
    return F.ceil(zc * F.sqrt(var))


def safety_stock_floored(mean: Column, std: Column, lead_time, lead_time_std, z) -> Column:
    """As ``safety_stock`` with a negative variance treated as 0."""
    lt, lts, zc = col_or_lit(lead_time), col_or_lit(lead_time_std), col_or_lit(z)
    var = lt * std * std + mean * mean * lts * lts
    return F.ceil(zc * F.sqrt(F.when(var < 0, F.lit(0.0)).otherwise(var)))


def reorder_point(lead_time_demand: Column, safety: Column) -> Column:
    return F.ceil(lead_time_demand + safety)


def holding_cost(price: Column, rate, fallback: float | None = None) -> Column:
    """Yearly holding cost per unit; with ``fallback``, used when price x rate is missing or <= 0."""
    h = price * col_or_lit(rate)
    if fallback is None:
        return h
    return F.when(h.isNull() | (h <= 0), F.lit(fallback)).otherwise(h)


def economic_order_quantity(annual_demand: Column, order_cost, holding: Column,
                            floor_one: bool = False) -> Column:
    """ceil(sqrt(2 D S / H)), NULL when H <= 0; optionally never below one unit."""
    raw = F.sqrt(F.lit(2.0) * annual_demand * col_or_lit(order_cost) / holding)
    q = F.when(holding > 0, F.greatest(raw, F.lit(1.0)) if floor_one else raw)
    return F.ceil(q)


def risk_status(stock: Column, rop: Column, eoq: Column) -> Column:
    """CRITICAL at or below the reorder point, WARNING above ROP + 2.5 EOQ, else OPTIMAL.

    A comparison with a missing value falls through to OPTIMAL.
    """
    return (F.when(stock <= rop, F.lit(STATUS_CRITICAL))
            .when(stock > rop + F.lit(OVERSTOCK_EOQ_MULTIPLE) * eoq, F.lit(STATUS_WARNING))
            .otherwise(F.lit(STATUS_OPTIMAL)))


def prevented_stockout_loss(status: Column, mean: Column, price: Column) -> Column:
    """Revenue a timely order protects: 30 days of demand at 95% of price, on CRITICAL rows."""
    loss = mean * F.lit(float(STOCKOUT_PROTECTION_DAYS * STOCKOUT_MARGIN)) * price
    return F.when(status.startswith("CRITICAL"), loss).otherwise(F.lit(0.0))


def overstock_capital(status: Column, stock: Column, rop: Column, eoq: Column, price: Column) -> Column:
    """Capital held above the order band, on WARNING rows."""
    return F.when(status.startswith("WARNING"), (stock - rop - eoq) * price).otherwise(F.lit(0.0))


def newsvendor_ratio(price: Column, cost: Column, salvage: Column) -> Column:
    """(price - cost) / (price - salvage), 0.5 when the divisor is <= 0 or missing."""
    div = price - salvage
    return F.when(div > 0, (price - cost) / div).otherwise(F.lit(0.5))
