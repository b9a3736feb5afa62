"""Reproducible sampling and assignment with keyed uniforms.

Each row's draw u = keyed_uniform(seed, salt, key) depends only on its key,
so results are identical under any partitioning, on any number of
executors, and on reruns.  Weighted assignment to a dimension (a supplier
picked in proportion to its volume) is a range lookup ``lo <= u < hi``; it
is turned into an equi-join on a bucket of u, so no row is compared with
every interval.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.keys import category_key, supplier_key
from procura.functions.uniform import keyed_hex_int, keyed_uniform
from procura.operators.current import current_orders
from procura.operators.joins import bounded_broadcast
from procura.operators.ordering import materialise, with_global_order

DEFAULT_SEED = 42
# Real weights that add up to 1 are turned into whole numbers of this many parts.
WEIGHT_UNITS = 10**15


def sample_exact(
    df: DataFrame,
    key: str = "supplier_id",
    n: int = 12,
    seed: int = DEFAULT_SEED,
    salt: str = "audit",
    always=("SUP-007",),
) -> DataFrame:
    """Exactly ``n`` rows (all if fewer) with the smallest (u, key), plus the ``always`` rows present.

    The top-``n`` is a distributed take-ordered: each partition keeps its own
    ``n`` best rows before they are merged."""
    always = list(always or [])
    k = F.col(key)
    u = keyed_uniform(seed, salt, k)
    pool = df.filter(~k.isin(always)) if always else df
    picked = pool.select(k.alias(key), u.alias("u")).orderBy(F.col("u"), F.col(key)).limit(n)
    picked = picked.withColumn("is_forced", F.lit(False))
    if not always:
        return picked
    forced = df.filter(k.isin(always)).select(k.alias(key), u.alias("u"), F.lit(True).alias("is_forced"))
    return picked.unionByName(forced)


def cumulative_bounds(weights) -> list[float]:
    """Upper bounds c1 < ... < ck = 1 of weights divided by their sum."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    bounds, acc = [], 0.0
    for w in weights:
        acc += float(w)
        bounds.append(acc / total)
    bounds[-1] = 1.0
    return bounds


def assign_weighted(
    df: DataFrame,
    key: str = "supplier_id",
    labels=("pilot", "control", "rest"),
    weights=(0.2, 0.3, 0.5),
    seed: int = DEFAULT_SEED,
    salt: str = "cohort",
    out: str = "cohort",
) -> DataFrame:
    """Each row gets the i-th label when c(i-1) <= u < c(i), the bounds being cumulative weights."""
    if len(labels) != len(weights):
        raise ValueError("one weight per label")
    u = keyed_uniform(seed, salt, F.col(key))
    bounds = cumulative_bounds(weights)
    expr = None
    for label, bound in zip(labels, bounds):
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    return df.select(F.col(key), expr.alias(out))


def fill_in_range(
    df: DataFrame, key: str, col: str, lo: Column, hi: Column, kind: str = "int", seed: int = DEFAULT_SEED,
    salt: str = "range", places: int = 2,
) -> DataFrame:
    """Adds ``col``, a uniform draw between the inclusive bounds ``lo`` and ``hi`` (columns, so they may
    vary by row): an integer, a real number of ``places`` decimals or a date, keyed by ``key``."""
    return df.withColumn(col, uniform_in_range(F.col(key), lo, hi, kind, seed, salt, places))


def uniform_in_range(key: Column, lo: Column, hi: Column, kind: str, seed: int, salt: str, places: int = 2) -> Column:
    """lo + floor(u * (hi - lo + 1)) for integers, lo + u * (hi - lo) for reals, a day offset for dates."""
    u = keyed_uniform(seed, salt, key)
    if kind == "int":
        return (lo + F.floor(u * (hi - lo + F.lit(1)))).cast("int")
    if kind == "real":
        return F.round(lo + u * (hi - lo), places)
    if kind == "date":
        return F.date_add(lo, F.floor(u * (F.datediff(hi, lo) + F.lit(1))).cast("int"))
    raise ValueError(f"unknown kind {kind!r}")


def simulated_lead_days(orders: DataFrame, rules: DataFrame, seed: int = DEFAULT_SEED, salt: str = "lead") -> DataFrame:
    """One row per current po_id with a stand-in lead time drawn from its category's bounds.

    Null when no rule matches or the order's current rows disagree on category, a row without one included."""
    cur = current_orders(orders)
    per_order = cur.groupBy("po_id").agg(
        (F.count_distinct("category") + F.max(F.col("category").isNull().cast("int"))).alias("_n_cat"),
        F.min("category").alias("category"),
    )
    r = rules.select(category_key("category").alias("_cat"), "lead_days_min", "lead_days_max")
    j = per_order.withColumn("_cat", category_key("category")).join(bounded_broadcast(r), "_cat", "left")
    j = fill_in_range(j, "po_id", "_draw", F.col("lead_days_min"), F.col("lead_days_max"), "int", seed, salt)
    return j.select("po_id", F.when(F.col("_n_cat") <= 1, F.col("_draw")).alias("sim_lead_days"))


def _bucket_bits(n_intervals: int) -> int:
    """log2 of the bucket count: about four buckets per interval, at least 2**10, at most 2**24."""
    return int(min(24, max(10, math.ceil(math.log2(max(n_intervals, 1))) + 2)))


def bucketed_intervals(ranked: DataFrame, total: Column, bits: int) -> DataFrame:
    """Each interval [_c - _w, _c) of ``total`` once per bucket that it touches, of 2**bits equal buckets.

    Buckets come from whole-number division: a boundary just below a bucket's edge stays in its bucket."""
    c_hi, c_lo = F.col("_c").cast("decimal(38,0)"), (F.col("_c") - F.col("_w")).cast("decimal(38,0)")

    def bucket(bound: Column) -> Column:
        return F.least(F.call_function("div", bound * F.lit(2**bits), total), F.lit(2**bits - 1))

    return ranked.select(
        "_dim", c_lo.alias("_clo"), c_hi.alias("_chi"), F.explode(F.sequence(bucket(c_lo), bucket(c_hi))).alias("_b")
    )


def assign_by_counts(keys: DataFrame, key: str, dims: DataFrame, dim_key: str, weight: str, seed: int, salt: str,
                     out: str) -> DataFrame:
    """Each key row gets the dimension row whose interval holds its u; intervals have integer weights.

    Dimension rows sorted by ``dim_key`` get consecutive intervals [C_prev/W, C/W)
    where C is the running weight and W the total.  Comparisons are exact
    integer arithmetic on u = (2x + 1) / 2**53."""
    dims = dims.filter(F.col(weight) > 0).select(F.col(dim_key).alias("_dim"), F.col(weight).cast("bigint").alias("_w"))
    # The dimension table is read three times below; compute it once.
    dims = materialise(dims)
    n_dims = dims.count()
    if n_dims == 0:
        return keys.sparkSession.createDataFrame([], f"{key} string, {out} string")
    ranked = with_global_order(dims, order=[F.col("_dim").asc()], running_sums={"_c": F.col("_w")})
    total = dims.agg(F.sum("_w").cast("decimal(38,0)")).scalar()
    bits = _bucket_bits(n_dims)
    intervals = bucketed_intervals(ranked, total, bits)
    two_x1 = (keyed_hex_int(seed, salt, F.col(key)) * 2 + 1).cast("decimal(38,0)")
    k = keys.select(F.col(key), two_x1.alias("_u2"))
    k = k.withColumn("_b", F.shiftright(F.col("_u2").cast("bigint"), 53 - bits))
    scale = F.lit(2**53).cast("decimal(38,0)")
    j = k.join(intervals, "_b").filter(
        (F.col("_clo") * scale <= F.col("_u2") * total) & (F.col("_u2") * total < F.col("_chi") * scale)
    )
    return j.select(F.col(key), F.col("_dim").alias(out))


def assign_skewed_keys(orders: DataFrame, master: DataFrame, seed: int = DEFAULT_SEED, salt: str = "supplier") -> DataFrame:
    """Each current po_id gets a stand-in supplier drawn in proportion to supplier order volumes."""
    cur = current_orders(orders).select("po_id", supplier_key("supplier_id").alias("_key"))
    volumes = (
        cur.filter(F.col("_key").isNotNull())
        .select("po_id", "_key")
        .distinct()
        .groupBy(F.col("_key").alias("supplier_id"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    weights = master.select("supplier_id").join(volumes, "supplier_id", "inner")
    po_ids = cur.select("po_id").distinct()
    return assign_by_counts(po_ids, "po_id", weights, "supplier_id", "weight", seed, salt, "sim_supplier_id")


def gamma_johnk(df: DataFrame, key: str, seed: int, salt: str, alpha: float, tries: int = 32) -> DataFrame:
    """Adds ``gamma``, a Gamma(alpha) draw for 0 < alpha < 1 by Johnk's method, from keyed uniforms.

    Try i uses u1, u2 keyed by (salt, i, key); the first pair with
    x = u1^(1/alpha), y = u2^(1/(1-alpha)) and x + y <= 1 is accepted and
    the draw is -ln(u3) * x / (x + y).  Each try succeeds with probability
    above one half, so 32 tries all fail with probability below 2**-32; the
    job then stops with an error.  Tries are rows (one per key and try), so the
    arithmetic runs in generated code; the first accepted try is a
    ``min`` over a struct led by the try number."""
    if not 0 < alpha < 1:
        raise ValueError("Johnk's method needs 0 < alpha < 1")
    k = F.col(key)

    def u(tag: str) -> Column:
        text = F.concat(F.lit(f"{int(seed)}|{salt}-{tag}-"), F.col("_try").cast("string"), F.lit("|"), k.cast("string"))
        x = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
        return (x.cast("double") + F.lit(0.5)) / F.lit(float(2**52))

    tried = df.select(k, F.explode(F.sequence(F.lit(1), F.lit(tries))).alias("_try"))
    tried = tried.select(
        k, "_try", F.pow(u("x"), F.lit(1.0 / alpha)).alias("_x"), F.pow(u("y"), F.lit(1.0 / (1.0 - alpha))).alias("_y")
    )
    first = tried.filter(F.col("_x") + F.col("_y") <= F.lit(1.0)).groupBy(k).agg(
        F.min(F.struct("_try", "_x", "_y")).alias("_first")
    )
    u3 = (keyed_hex_int(seed, f"{salt}-e", k).cast("double") + F.lit(0.5)) / F.lit(float(2**52))
    draw = -F.log(u3) * F.col("_first._x") / (F.col("_first._x") + F.col("_first._y"))
    failed = F.raise_error(F.concat(F.lit("no Gamma draw was accepted for "), k.cast("string")))
    gamma = F.when(F.col("_first").isNull() & k.isNotNull(), failed.cast("double")).otherwise(draw)
    return df.join(first, key, "left").withColumn("gamma", gamma).drop("_first")


def dirichlet_weights(master: DataFrame, alpha: float = 0.8, seed: int = DEFAULT_SEED, salt: str = "dirichlet") -> DataFrame:
    """A symmetric Dirichlet(alpha) weight per supplier: normalised Gamma(alpha) draws."""
    g = materialise(gamma_johnk(master.select("supplier_id"), "supplier_id", seed, salt, alpha))
    total = g.agg(F.sum("gamma")).scalar()
    return g.select("supplier_id", (F.col("gamma") / total).alias("weight"))


def dirichlet_supplier_assignment(
    orders: DataFrame, master: DataFrame, alpha: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each current po_id gets a stand-in supplier drawn by Dirichlet(alpha) supplier weights.

    Gives a Pareto-like skew of orders over suppliers for load tests; the
    supplier's weight is returned with it."""
    weights = dirichlet_weights(master, alpha, seed)
    # Whole-number weights keep neighbouring intervals exactly adjacent.
    shares = weights.withColumn("share", F.greatest(F.round(F.col("weight") * WEIGHT_UNITS), F.lit(1)).cast("bigint"))
    po_ids = current_orders(orders).select("po_id").distinct()
    assigned = assign_by_counts(po_ids, "po_id", shares, "supplier_id", "share", seed, "dirichlet-pick", "sim_supplier_id")
    return assigned.join(weights.withColumnRenamed("supplier_id", "sim_supplier_id"), "sim_supplier_id").select(
        "po_id", "sim_supplier_id", F.col("weight").alias("supplier_weight")
    )


def _u_sql(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    return f"((('0x' || substr(md5('{seed}|{salt}|' || {key}), 1, 13))::bigint)::double + 0.5) / 4503599627370496.0"


SAMPLE_EXACT_SQL = f"""
select supplier_id, u, false as is_forced from (
  select supplier_id, {_u_sql('audit', 'supplier_id')} as u from supplier_master where supplier_id <> 'SUP-007'
  order by u, supplier_id limit 12)
union all
select supplier_id, {_u_sql('audit', 'supplier_id')} as u, true from supplier_master where supplier_id = 'SUP-007'
"""

ASSIGN_WEIGHTED_SQL = f"""
select supplier_id, case when u < 0.2 then 'pilot' when u < 0.5 then 'control' else 'rest' end as cohort
from (select supplier_id, {_u_sql('cohort', 'supplier_id')} as u from supplier_master)
"""

FILL_IN_RANGE_SQL = S.with_clause(S.CURRENT) + f"""
, p as (select po_id, count(distinct category) + max((category is null)::int) as n_cat, min(category) as category from current_orders group by po_id),
r as (select *, lower(trim(regexp_replace(category, '[\\s\\xa0]+', ' ', 'g'))) as cat from category_rules)
select p.po_id, case when n_cat <= 1 then (r.lead_days_min + floor({_u_sql('lead', 'p.po_id')}
   * (r.lead_days_max - r.lead_days_min + 1)))::int end as sim_lead_days
from p left join r on r.cat = lower(trim(regexp_replace(p.category, '[\\s\\xa0]+', ' ', 'g')))
"""

ASSIGN_SKEWED_KEYS_SQL = S.with_clause(S.CURRENT) + """
, vol as (select upper(trim(supplier_id)) as supplier_id, count(distinct po_id) as w from current_orders
   where upper(trim(supplier_id)) is not null group by 1),
d as (select m.supplier_id, v.w from supplier_master m join vol v using (supplier_id) where v.w > 0),
c as (select supplier_id, w, sum(w) over (order by supplier_id rows between unbounded preceding and current row) as c,
   sum(w) over () as total from d),
k as (select distinct po_id, 2 * (('0x' || substr(md5('42|supplier|' || po_id), 1, 13))::bigint)::hugeint + 1 as u2
   from current_orders)
select k.po_id, c.supplier_id as sim_supplier_id from k join c
  on (c.c - c.w)::hugeint * 9007199254740992::hugeint <= k.u2 * c.total::hugeint
 and k.u2 * c.total::hugeint < c.c::hugeint * 9007199254740992::hugeint
"""
