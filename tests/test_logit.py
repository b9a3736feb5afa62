"""The late-delivery model equals a plain maximum-likelihood fit over the raw training rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from procura.operators.current import CURRENT_ORDERS_SQL
from procura.plans import jobs
from tests.conftest import tables_dir

TRAINING_SQL = """
with c as ({current}),
r as (select distinct lower(trim(regexp_replace(category, '[\\s\\xa0]+', ' ', 'g'))) as cat from category_rules)
select o.po_id, o.loaded_at, o.actual_delivery_date is null as open,
  case when o.actual_delivery_date > o.promised_delivery_date then 1.0 else 0.0 end as y,
  1.0, m.is_underperformer::double, s.delay_multiplier, date_diff('day', o.po_date, o.promised_delivery_date)::double,
  (r.cat = 'electronics')::double, (r.cat = 'packaging')::double, (r.cat = 'mro supplies')::double
from c o join supplier_master m on m.supplier_id = upper(trim(o.supplier_id))
join r on r.cat = lower(trim(regexp_replace(o.category, '[\\s\\xa0]+', ' ', 'g')))
join seasonal_factors s on s.month = month(o.po_date)
where o.po_date is not null and o.promised_delivery_date is not null
"""


def _training(folder):
    con = duckdb.connect()
    for t in ["purchase_orders", "supplier_master", "category_rules", "seasonal_factors"]:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con.execute(TRAINING_SQL.format(current=CURRENT_ORDERS_SQL)).fetchall()


def _newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coefficients_and_scores_match_a_direct_fit(spark, scale):
    folder = tables_dir(scale)
    rows = _training(folder)
    train = [r for r in rows if not r[2]]
    x = np.array([r[4:] for r in train], dtype=float)
    y = np.array([r[3] for r in train], dtype=float)
    beta = _newton(x, y)
    got = dict(jobs.late_delivery_logit_job(spark, folder).collect())
    names = ["intercept", "underperformer", "multiplier", "lead_days", "electronics", "packaging", "mro_supplies"]
    for name, b in zip(names, beta):
        assert math.isclose(got[name], b, rel_tol=1e-6, abs_tol=1e-9), (name, got[name], b)
    scores = {(r[0], r[1]): r[2] for r in jobs.late_delivery_scores_job(spark, folder).collect()}
    open_rows = [r for r in rows if r[2]]
    assert len(scores) == len(open_rows)
    for r in open_rows:
        want = 1 / (1 + math.exp(-float(np.dot(beta, np.array(r[4:], dtype=float)))))
        assert math.isclose(scores[(r[0], r[1])], want, rel_tol=1e-6)
