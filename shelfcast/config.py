"""Business parameters and fixed labels.

The replenishment defaults are a supplier lead time of 7 days with a standard
deviation of 1.5 days, a safety factor of 1.65 (about 95% service), a yearly
holding rate of 25% of the unit price and a fixed cost of 15 dollars per order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PolicyParams:
    lead_time: float = 7.0
    lead_time_std: float = 1.5
    z: float = 1.65
    holding_rate: float = 0.25
    order_cost: float = 15.0


DEFAULT_POLICY = PolicyParams()

# Inventory status labels; consumers match on the first word only.
STATUS_CRITICAL = "CRITICAL: Stockout Risk (Order Now)"
STATUS_WARNING = "WARNING: Overstocked (Discount/Stop Order)"
STATUS_OPTIMAL = "OPTIMAL: Balanced Inventory"

# Stock above reorder point + this many order quantities counts as overstocked.
OVERSTOCK_EOQ_MULTIPLE = 2.5
# Days of demand protected by a timely order, and the margin kept on it.
STOCKOUT_PROTECTION_DAYS = 30
STOCKOUT_MARGIN = 0.95

# Demand pattern classes (average demand interval and squared variation cuts 1.32 and 0.49).
DEMAND_CLASS_SMOOTH = "Smooth (ARIMA/LightGBM)"
DEMAND_CLASS_ERRATIC = "Erratic (High Variance)"
DEMAND_CLASS_INTERMITTENT = "Intermittent (Croston/Tweedie)"
DEMAND_CLASS_LUMPY = "Lumpy (Zero-Inflated Tweedie Required)"

# Recommended policy per ABC-XYZ cell, in matrix order AX..CZ.
ABC_XYZ_POLICIES = {
    "AX": "Strict JIT / Daily Replenishment / 98% Service Level",
    "AY": "Dynamic Safety Stock / Weekly Review / 95% Service Level",
    "AZ": "Executive Priority Buffer / Dedicated Safety Stock / 95% Service Level",
    "BX": "Bi-Weekly Automated Reorder / 92% Service Level",
    "BY": "Standard Reorder Point (ROP) / 90% Service Level",
    "BZ": "Consolidated Monthly Order / 88% Service Level",
    "CX": "Bulk EOQ Purchasing / Quarterly Review / 85% Service Level",
    "CY": "Min-Max Replenishment / 80% Service Level",
    "CZ": "Make-to-Order / Stockout Acceptable / 75% Service Level",
}

# Safety factor z by ABC class (A 98%, B 92%, C 85% service); items without a class use the default.
CLASS_SERVICE_Z = {"A": 2.05, "B": 1.41, "C": 1.04}

# Newsvendor unit cost and salvage value as shares of price, per food department.
NEWSVENDOR_SHARES = {
    "FOODS_1": (0.60, 0.15),
    "FOODS_2": (0.65, 0.20),
    "FOODS_3": (0.55, 0.30),
}

# Weekday names for calendar wday 1..7 (1 is Saturday).
WEEKDAY_NAMES = ["Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]

# Forecast runs in the forecasts table: the backtest over the last 28 history days and the live run after it.
BACKTEST_RUN = "fc_20240126_bt"
LIVE_RUN = "fc_20240127_live"
