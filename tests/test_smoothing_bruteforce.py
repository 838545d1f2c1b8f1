"""Step-rounded exponential smoothing on the smallest data folder against a plain Python fold."""

import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from shelfcast import jobs
from shelfcast.operators import panel


def test_exponential_smoothing_matches_python_fold(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("sales_train", "calendar", "sell_prices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rows = con.execute(f"WITH {panel.MASTER_PANEL_CTES} SELECT store_id, item_id, date, sales FROM master "
                       "ORDER BY store_id, item_id, date").fetchall()
    want = {}
    prev_key, e = None, None
    for store, item, date, sales in rows:
        if (store, item) != prev_key:
            prev_key, e, idx = (store, item), Decimal(sales), 1
        else:
            idx += 1
            e = (Decimal("0.3") * sales + Decimal("0.7") * e).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        want[(store, item, idx)] = float(e)
    got = {(r.store_id, r.item_id, r.row_idx): r.ewma_value
           for r in jobs.exponential_smoothing(spark, folder).collect()}
    assert got == want
