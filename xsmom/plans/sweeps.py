"""Running the study under every stored configuration in one job.

The stored configurations are a small fixed settings table; its rows are read
on the driver and become literal parameters of the
plan. The plan stays one branch however many configurations there are:

1. every lookback's trailing mean is computed in one window pass over the
   panel (same partitioning and order, so one shuffle and one sort);
2. each panel row is stacked once per configuration with a generator
   (``inline``), carrying that configuration's signal, k and thresholds;
3. legs are picked per (configuration, universe, month): top/bottom-k as a
   row-number filter with the largest k as the literal limit (Spark runs it
   as a partial top-k before the shuffle) and the row's own k applied after;
   rank thresholds from ranks over the same partition;
4. one grouped aggregate and one regression pass keyed by (config, universe).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xsmom.functions.parsing import percent_value
from xsmom.operators import ingest
from xsmom.operators.inference import best_of_many
from xsmom.operators.panel import dealt, trailing_means, with_period_idx
from xsmom.operators.portfolio import sharpe_stats
from xsmom.operators.ranks import leg_positions, rounded
from xsmom.operators.regression import hac_se, regression_moments
from xsmom.sources.tables import read_table

SWEEP_COLUMNS = ("config_id", "universe_id", "n_obs", "mean", "sd", "sharpe_annual", "alpha", "beta", "hac_se_beta")
BY = ("config_id", "universe_id")
MONTH = ("config_id", "universe_id", "period")


def load_configs(spark: SparkSession, data_dir: str) -> list[dict]:
    """The stored study settings as plain dictionaries, ordered by id."""
    return [r.asDict() for r in read_table(spark, data_dir, "study_configs").orderBy("config_id").collect()]


def _lookup(configs: list[dict], field: str) -> Column:
    """A literal map from config id to one of its settings, applied to ``config_id``."""
    m = F.create_map(*[x for c in configs for x in (F.lit(c["config_id"]), F.lit(c[field]))])
    return m[F.col("config_id")]


def _stack(df: DataFrame, keep: list[str], configs: list[dict], fields: dict) -> DataFrame:
    """Repeat each row once per configuration, adding ``config_id`` and per-configuration fields.

    ``fields`` maps an output name to a function of the configuration giving
    the column to use (for example the signal of its lookback).
    """
    items = F.array(*[
        F.struct(F.lit(c["config_id"]).cast("int").alias("config_id"), *[fn(c).alias(name) for name, fn in fields.items()])
        for c in configs
    ])
    return df.select(*keep, F.inline(items))


def _topk_legs(stacked: DataFrame, configs: list[dict], order: str) -> DataFrame:
    """Winner/loser flags of top/bottom-k legs with per-configuration k, months with 2k signals."""
    k = _lookup(configs, "k")
    part = Window.partitionBy(*MONTH)
    placed = (
        stacked.where(F.col("signal").isNotNull())
        .withColumn("_s", rounded("signal"))
        .withColumn("is_winner", F.row_number().over(part.orderBy(F.col("_s").desc(), F.col(order))) <= k)
        .withColumn("is_loser", F.row_number().over(part.orderBy(F.col("_s"), F.col(order))) <= k)
        .withColumn("_n", F.count(F.lit(1)).over(part))
    )
    legs = placed.where((F.col("_n") >= 2 * k) & (F.col("is_winner") | F.col("is_loser")))
    return legs.select(*MONTH, order, "ret", "is_winner", "is_loser")


def _threshold_legs(stacked: DataFrame, configs: list[dict], order: str) -> DataFrame:
    """Winner/loser flags by rank thresholds with each configuration's rank rule."""
    s = stacked.where(F.col("signal").isNotNull()).withColumn("_s", rounded("signal"))
    part = Window.partitionBy(*MONTH)
    w = part.orderBy("_s")
    first = F.row_number().over(part.orderBy("_s", order)).cast("double")
    low = F.rank().over(w).cast("double")
    avg = (low + F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))) / 2.0
    method = _lookup(configs, "rank_method")
    r = F.when(method == "first", first).when(method == "min", low).when(method == "average", avg)
    ranked = s.withColumn("_r", r)
    return ranked.select(
        *MONTH,
        order,
        "ret",
        F.coalesce(F.col("_r") >= _lookup(configs, "winner_min"), F.lit(False)).alias("is_winner"),
        F.coalesce(F.col("_r") <= _lookup(configs, "loser_max"), F.lit(False)).alias("is_loser"),
    )


def _spreads(legs: DataFrame) -> DataFrame:
    means = legs.groupBy(*MONTH).agg(
        F.avg(F.when(F.col("is_winner"), F.col("ret"))).alias("winner"),
        F.avg(F.when(F.col("is_loser"), F.col("ret"))).alias("loser"),
    )
    return means.where(F.col("winner").isNotNull() & F.col("loser").isNotNull()).select(
        *MONTH, (F.col("winner") - F.col("loser")).alias("spread")
    )


def _summarize(series: DataFrame, factors: DataFrame, configs: list[dict]) -> DataFrame:
    """Spread statistics and market regression per (config, universe).

    ``factors`` holds (config_id, universe_id, period, mkt_rf).
    """
    stats = sharpe_stats(series, BY, "spread").select(*BY, F.col("n").alias("n_obs"), "mean", "sd", "sharpe_annual")
    sample = series.join(factors, list(MONTH))
    top = max(c["maxlags"] for c in configs)
    m = regression_moments(sample, BY, "spread", "mkt_rf", top)
    fit = m.select(*BY, "alpha", "beta", hac_se("b", _lookup(configs, "maxlags"), top).alias("hac_se_beta"))
    return stats.join(fit, list(BY), "left").select(*SWEEP_COLUMNS)


def _stock_spreads(signals: DataFrame, configs: list[dict], order: str = "asset_id") -> DataFrame:
    """Monthly spreads of every configuration's top/bottom-k legs.

    Legs depend only on (lookback, k), and the k best of a month are the
    first k of its order by signal. So each cell is shuffled once, with the
    signals of all lookbacks, and placed under each of them
    (``leg_positions``). Only cells within the largest k of an end are
    expanded to each k of their lookback and averaged per leg, and only then,
    one row per month, copied to the configurations sharing that (lookback, k).
    """
    lookbacks = sorted({c["lookback"] for c in configs})
    ks = {lb: sorted({c["k"] for c in configs if c["lookback"] == lb}) for lb in lookbacks}
    ks_of = F.create_map(*[x for lb in lookbacks for x in (F.lit(lb), F.array(*[F.lit(k) for k in ks[lb]]))])[F.col("lookback")]
    nearest = F.least("from_top", "from_bottom")

    places = leg_positions(signals, {lb: f"signal_{lb}" for lb in lookbacks}, ("ret",), order=order)
    legs = places.where(nearest <= max(max(v) for v in ks.values())).withColumn("k", F.explode(ks_of)).where(nearest <= F.col("k"))
    means = legs.groupBy("universe_id", "period", "lookback", "k").agg(
        F.avg(F.when(F.col("from_top") <= F.col("k"), F.col("ret"))).alias("winner"),
        F.avg(F.when(F.col("from_bottom") <= F.col("k"), F.col("ret"))).alias("loser"),
        F.first("n_signals").alias("_n"),
    )
    spreads = means.where((F.col("_n") >= 2 * F.col("k")) & F.col("winner").isNotNull() & F.col("loser").isNotNull())
    targets = F.array(*[
        F.struct(F.lit(c["config_id"]).cast("int").alias("config_id"), F.lit(c["lookback"]).alias("_lb"), F.lit(c["k"]).alias("_k"))
        for c in configs
    ])
    mine = F.filter(targets, lambda t: (t["_lb"] == F.col("lookback")) & (t["_k"] == F.col("k")))
    return spreads.select(
        "universe_id", "period", (F.col("winner") - F.col("loser")).alias("spread"), F.inline(mine)
    ).select(*MONTH, "spread")


def sweep_stock(panel: DataFrame, factors: DataFrame, configs: list[dict], calendar: DataFrame | None = None) -> DataFrame:
    """The top/bottom-k long-short study of every stock universe under each configuration.

    Only ``lookback``, ``k`` and ``maxlags`` apply: legs are always top/bottom-k
    and months need at least 2k signals.
    """
    lookbacks = sorted({c["lookback"] for c in configs})
    signals = trailing_means(with_period_idx(panel, ("universe_id",), calendar=calendar), lookbacks, ("universe_id",), "asset_id")
    series = _stock_spreads(signals, configs, "asset_id")
    per_config = _stack(factors, ["universe_id", "period", "mkt_rf"], configs, {})
    return _summarize(series, per_config.select(*MONTH, "mkt_rf"), configs)


def config_sweep_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock long-short study for every universe under every stored configuration."""
    raw = read_table(spark, data_dir, "stock_returns")
    factors = ingest.clean_factor_series(read_table(spark, data_dir, "factor_returns"))
    return sweep_stock(ingest.clean_stock_panel(raw), factors, load_configs(spark, data_dir), ingest.stock_calendar(raw))


def sweep_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the best configuration of each stock universe earned more than the luckiest of as many would by chance."""
    raw, configs = read_table(spark, data_dir, "stock_returns"), load_configs(spark, data_dir)
    panel = with_period_idx(ingest.clean_stock_panel(raw), ("universe_id",), ingest.stock_calendar(raw))
    return best_of_many(_stock_spreads(trailing_means(panel, sorted({c["lookback"] for c in configs})), configs))


def _read_as(parser: str) -> str:
    """Parsers that give the same values share one reading (coerce reads like strict)."""
    return "suffix" if parser == "suffix" else "strict"


def _legs_key(config: dict) -> tuple:
    """What the legs of a sector configuration depend on."""
    rule = ("k",) if config["rank_method"] == "top_bottom_k" else ("loser_max", "winner_min")
    return _read_as(config["parser"]), config["lookback"], config["rank_method"], *[config[c] for c in rule]


def sweep_sector(raw_wide: DataFrame, configs: list[dict]) -> DataFrame:
    """Every configuration (rank rule, thresholds, parser, lookback) on every sector universe.

    The wide feed is unpivoted once with every needed reading of the text as a
    column; each (reading, lookback) signal is a column of one window pass.
    Cells are shuffled by month before they are copied to the configurations.
    Configurations with the same legs share them: only the first is ranked, and
    its monthly spreads are copied to the others.
    """
    readings = sorted({_read_as(c["parser"]) for c in configs})
    kept = ingest.sector_kept_months(raw_wide)
    assets = [c for c in raw_wide.columns if c not in ("universe_id", "mdate", "rf", "mkt_rf", "loaded_at")]
    cells = F.array(*[F.struct(F.lit(a).alias("asset"), F.lit(i + 1).alias("asset_ord"), F.col(a).alias("text")) for i, a in enumerate(assets)])
    panel = kept.select("universe_id", "period", "period_idx", F.inline(cells)).select(
        "universe_id", "period", "period_idx", "asset", "asset_ord",
        *[percent_value("text", p).alias(f"ret_{p}") for p in readings],
    )
    signals = panel
    for p in readings:
        lbs = sorted({c["lookback"] for c in configs if _read_as(c["parser"]) == p})
        signals = trailing_means(signals, lbs, ("universe_id",), "asset", value=f"ret_{p}", prefix=f"signal_{p}_")
    sharing: dict[tuple, list[dict]] = {}
    for c in configs:
        sharing.setdefault(_legs_key(c), []).append(c)
    ranked = [same[0] for same in sharing.values()]
    stacked = _stack(
        dealt(signals.drop("asset", "period_idx"), "universe_id", "period"),
        ["universe_id", "period", "asset_ord"],
        ranked,
        {
            "signal": lambda c: F.col(f"signal_{_read_as(c['parser'])}_{c['lookback']}"),
            "ret": lambda c: F.col(f"ret_{_read_as(c['parser'])}"),
        },
    )
    topk_cfg = [c for c in ranked if c["rank_method"] == "top_bottom_k"]
    rank_cfg = [c for c in ranked if c["rank_method"] != "top_bottom_k"]
    parts = []
    if topk_cfg:
        ids = [c["config_id"] for c in topk_cfg]
        parts.append(_spreads(_topk_legs(stacked.where(F.col("config_id").isin(ids)), topk_cfg, "asset_ord")))
    if rank_cfg:
        ids = [c["config_id"] for c in rank_cfg]
        parts.append(_spreads(_threshold_legs(stacked.where(F.col("config_id").isin(ids)), rank_cfg, "asset_ord")))
    spreads = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    members = F.create_map(*[
        x for same in sharing.values() for x in (F.lit(same[0]["config_id"]), F.array(*[F.lit(c["config_id"]) for c in same]))
    ])
    series = spreads.withColumn("config_id", F.explode(members[F.col("config_id")]))
    factor_cols = kept.select(
        "universe_id", "period", *[percent_value("mkt_rf", p).alias(f"mkt_{p}") for p in readings]
    )
    per_config = _stack(factor_cols, ["universe_id", "period"], configs, {"mkt_rf": lambda c: F.col(f"mkt_{_read_as(c['parser'])}")})
    return _summarize(series, per_config.select(*MONTH, "mkt_rf"), configs)


def config_sweep_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored configuration run on every thirty-sector universe."""
    return sweep_sector(read_table(spark, data_dir, "sector_returns_wide"), load_configs(spark, data_dir))
