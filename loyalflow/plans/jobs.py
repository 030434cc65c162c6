"""Ready-to-run jobs over a folder of input tables: each takes ``(spark, root)``.

``root`` holds one ``{table}.parquet`` per input. The jobs use the default run:
chain ALPHA over every calendar day, so they cover the whole tables. Jobs that
publish write into a fresh folder under the session's shared checkpoint folder and
return what they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.operators import allocate as A
from loyalflow.operators import audit as Au
from loyalflow.operators import customers as Cu
from loyalflow.operators import forecast as Fo
from loyalflow.operators import graph as G
from loyalflow.operators import sketches as Sk
from loyalflow.operators import basket as B
from loyalflow.operators import pos as P
from loyalflow.operators import products as Pr
from loyalflow.operators import publish as U
from loyalflow.operators import reconcile as R
from loyalflow.operators import refunds as Re
from loyalflow.operators import scope as S
from loyalflow.operators import shortfalls as Sh
from loyalflow.plans import load as L
from loyalflow.plans.stages import Stages, control_totals as _control_totals
from loyalflow.sources import sinks
from loyalflow.sources.ingest import ingest_pos_feed, ingest_sales_feed
from loyalflow.sources.tables import Inputs

DEFAULT = LoadConfig()


def _stages(spark: SparkSession, root: str, cfg: LoadConfig = DEFAULT) -> Stages:
    return Stages(Inputs.from_parquet(spark, root), cfg)


def _shared_stages(spark: SparkSession, root: str, cfg: LoadConfig = DEFAULT) -> Stages:
    """Stages whose enriched basket is written once to the shared folder and read back.

    For jobs that use the basket in several branches (allocation and its base, accrual
    and redemption), so the basket and its reconciliation are computed once.
    """
    folder = sinks.fresh_folder(spark, "basket")
    return L.with_written_basket(_stages(spark, root, cfg), f"{folder}/eligible", f"{folder}/enriched")


def _targets(spark: SparkSession, name: str) -> L.Targets:
    return L.Targets(sinks.fresh_folder(spark, name))


# The whole load and its publishing steps

def loyalty_points_load(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.from_parquet(spark, root)
    return L.run_load(spark, inputs, DEFAULT, _targets(spark, "loyalty_points_load")).fact


def movements_stage_load(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.from_parquet(spark, root)
    result = L.run_load(spark, inputs, DEFAULT, _targets(spark, "movements_stage_load"))
    return result.movements.select(*U.MOVEMENT_COLUMNS)


def fact_load(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_points_load(spark, root)


def pos_feed_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged feed and its control figure; return the staged rows."""
    inputs = Inputs.from_parquet(spark, root)
    targets = _targets(spark, "pos_feed_staging")
    staged = L.stage_pos(spark, inputs, DEFAULT, targets)
    sinks.write_snapshot(L.pos_control_figure(staged), targets.control)
    return staged


def points_accrual(spark: SparkSession, root: str) -> DataFrame:
    targets = _targets(spark, "points_accrual")
    sinks.write_snapshot(_stages(spark, root).accrual, targets.accrual)
    return spark.read.parquet(targets.accrual).select(*U.ACCRUAL_COLUMNS)


def points_redemption(spark: SparkSession, root: str) -> DataFrame:
    targets = _targets(spark, "points_redemption")
    sinks.write_snapshot(_shared_stages(spark, root).redemption, targets.redemption)
    return spark.read.parquet(targets.redemption).select(*U.REDEMPTION_COLUMNS)


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return _control_totals(s.pos_staged, s.basket, s.redemption, s.accrual, s.target)


def day_slice_reload(spark: SparkSession, root: str) -> DataFrame:
    """Publish both chains, then reload the default chain's days twice; counts per slice."""
    inputs = Inputs.from_parquet(spark, root)
    targets = _targets(spark, "day_slice_reload")
    other = LoadConfig(chain_name="BETA")
    L.run_load(spark, inputs, other, targets)
    L.run_load(spark, inputs, DEFAULT, targets)
    L.run_load(spark, inputs, DEFAULT, targets)
    return L.slice_counts(spark, targets)


def range_backfill_resume(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every calendar day, one day at a time."""
    inputs = Inputs.from_parquet(spark, root)
    targets = _targets(spark, "range_backfill_resume")
    return L.backfill(spark, inputs, DEFAULT, targets)


def nightly_load_all_chains(spark: SparkSession, root: str) -> DataFrame:
    return L.nightly_load(spark, Inputs.from_parquet(spark, root), _targets(spark, "nightly_load"))


# Scope

def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).days


def scoped_stores(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.from_parquet(spark, root)
    return S.scoped_stores(inputs.store_master, DEFAULT.chain_name, DEFAULT.excluded_stores)


def chain_codes(spark: SparkSession, root: str) -> DataFrame:
    return S.chain_codes(Inputs.from_parquet(spark, root).store_master)


def period_index(spark: SparkSession, root: str) -> DataFrame:
    return S.period_index(_stages(spark, root).days)


# POS side

def pos_store_normalization(spark: SparkSession, root: str) -> DataFrame:
    return P.pos_store_normalization(Inputs.from_parquet(spark, root).pos_lines)


def pos_ticket_keys(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).pos_keyed.drop("cashier")


def pos_redemption_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.pos_redemption_keys(_stages(spark, root).pos_keyed)


def pos_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return P.pos_clean_lines(_stages(spark, root).pos_keyed)


# Sales side

def eligible_materials(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).eligible


def basket_build(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).basket.select(*B.BASKET_COLUMNS)


def loyalty_keys(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).loyalty


def campaign_discounts(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).campaign


def natural_points(spark: SparkSession, root: str) -> DataFrame:
    return B.ticket_natural_points(_stages(spark, root).sales)


def prorated_points(spark: SparkSession, root: str) -> DataFrame:
    return B.prorated_points(_stages(spark, root).basket)


# Reconciliation

def redemption_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).recon


def recon_universe(spark: SparkSession, root: str) -> DataFrame:
    return R.recon_universe(_stages(spark, root).facts)


def promoted_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.promoted_keys(_stages(spark, root).facts)


def other_concept_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.other_concept_keys(_stages(spark, root).facts)


def pos_points_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).enriched.select(
        *B.BASKET_KEY, "matched", "pos_points_earned", "points_redeemed", "promo_units"
    )


def valid_cases(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).enriched.select(*B.BASKET_KEY, "valid")


def publishable_keys(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    rows = s.basket.groupBy(*R.KEY).agg(F.count(F.lit(1)).alias("basket_rows"))
    keys = s.recon.where("publishable").select(*R.KEY)
    return keys.join(rows, on=R.KEY, how="inner")


# Allocation

def ledger_target(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).target


def allocation_base(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).base


def discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    return A.discount_allocation(_shared_stages(spark, root).allocated)


# Diagnostics over the basket and the reconciliation

def ticket_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Au.ticket_rollup(_stages(spark, root).enriched)


def pos_ticket_points(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Au.pos_ticket_points(s.pos_staged, s.basket)


def material_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Au.material_coverage(s.eligible, s.inputs.material_master, s.sales)


def tax_share_discounts(spark: SparkSession, root: str) -> DataFrame:
    return Au.tax_share_discounts(_stages(spark, root).enriched)


def campaign_net_discounts(spark: SparkSession, root: str) -> DataFrame:
    return Au.campaign_net_discounts(_stages(spark, root).enriched)


def redeemed_points_value(spark: SparkSession, root: str) -> DataFrame:
    return Au.redeemed_points_value(_stages(spark, root).enriched)


def redeemable_materials(spark: SparkSession, root: str) -> DataFrame:
    return Au.redeemable_materials(_stages(spark, root).enriched)


def double_counted_pos_points(spark: SparkSession, root: str) -> DataFrame:
    return Au.double_counted_pos_points(_stages(spark, root).enriched)


def conflicting_pos_rows(spark: SparkSession, root: str) -> DataFrame:
    return Au.conflicting_pos_rows(_stages(spark, root).pos_staged)


def pos_sales_redemption_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Au.pos_sales_redemption_mismatch(s.recon, P.pos_redemption_keys(s.pos_keyed))


def campaign_loyalty_overlap(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return Au.campaign_loyalty_overlap(s.allocated, s.recon, s.campaign)


def ledger_allocation_gap(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return Au.ledger_allocation_gap(s.allocated, s.base, s.target, s.redemption)


def ledger_store_day_balance(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    i = s.inputs
    return Au.ledger_store_day_balance(i.ledger_entries, i.dim_day, i.dim_store, s.enriched, s.days,
                                       s.cfg.ledger_chain)


def pos_points_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Au.pos_points_audit(s.pos_staged, s.sales)


def identified_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return Au.identified_sales_share(_stages(spark, root).sales)


def cashier_redemption_outliers(spark: SparkSession, root: str) -> DataFrame:
    return Au.cashier_redemption_outliers(_stages(spark, root).pos_keyed)


# Reports over the published movements

def missing_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return Au.missing_dimension_keys(s.movements, s.inputs.dim_store, s.inputs.dim_material)


def store_day_points_summary(spark: SparkSession, root: str) -> DataFrame:
    return Au.store_day_points_summary(_shared_stages(spark, root).movements)


def customer_points_balance(spark: SparkSession, root: str) -> DataFrame:
    return Au.customer_points_balance(_shared_stages(spark, root).movements)


def points_balance_history(spark: SparkSession, root: str) -> DataFrame:
    return Au.points_balance_history(_shared_stages(spark, root).movements)


def points_liability_by_month(spark: SparkSession, root: str) -> DataFrame:
    return Au.points_liability_by_month(_shared_stages(spark, root).movements)


def movement_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Au.movement_rollup(_shared_stages(spark, root).movements)


def top_customers_by_points(spark: SparkSession, root: str) -> DataFrame:
    return Au.top_customers_by_points(_stages(spark, root).accrual, k=10)


def top_redeemed_materials(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return Au.top_redeemed_materials(s.redemption, s.inputs.material_master, k=20)


def excluded_store_accrual(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Au.excluded_store_accrual(s.accrual, s.cfg.excluded_stores)


def redemption_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    s = _shared_stages(spark, root)
    return Au.redemption_rate_by_store(s.accrual, s.redemption)


# Customers, cards and products

def points_liability_ageing(spark: SparkSession, root: str) -> DataFrame:
    return Cu.points_liability_ageing(_shared_stages(spark, root).movements)


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    sinks.shared_root(spark)
    return Cu.customer_value_segments(_stages(spark, root).sales)


def customer_return_forecast(spark: SparkSession, root: str) -> DataFrame:
    sinks.shared_root(spark)
    return Fo.customer_return_forecast(Inputs.from_parquet(spark, root).sales_lines, as_of_day=20240407)


def card_use_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Cu.card_use_conflicts(Inputs.from_parquet(spark, root).sales_lines)


def refund_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    return Re.refund_purchase_match(Inputs.from_parquet(spark, root).sales_lines)


def materials_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return Pr.materials_bought_together(_stages(spark, root).sales)


def accrual_shortfall(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return Sh.accrual_shortfall(s.sales, s.eligible, s.accrual)


# Feed quality

def pos_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    sales = B.of_chain(s.inputs.sales_lines, s.cfg)
    return Sh.pos_feed_gaps(s.pos_keyed, sales, scoped_stores(spark, root), s.days)


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs.from_parquet(spark, root)
    return Au.late_feed_rows(i.pos_lines, i.sales_lines)


def duplicate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs.from_parquet(spark, root)
    return Au.duplicate_feed_rows(i.pos_lines, i.sales_lines)


# Ingest with quarantine

def pos_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs.from_parquet(spark, root)
    return ingest_pos_feed(spark, i.pos_lines, sinks.fresh_folder(spark, "pos_feed_ingest")).accepted


def sales_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs.from_parquet(spark, root)
    return ingest_sales_feed(spark, i.sales_lines, sinks.fresh_folder(spark, "sales_feed_ingest")).accepted


# Sketches and graph

def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return Sk.approx_distinct_customers(Inputs.from_parquet(spark, root).sales_lines)


def approx_ticket_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Sk.approx_ticket_total_quantiles(Inputs.from_parquet(spark, root).sales_lines)


def approx_top_materials(spark: SparkSession, root: str) -> DataFrame:
    return Sk.approx_top_materials(Inputs.from_parquet(spark, root).sales_lines)


def card_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    return G.card_customer_groups(Inputs.from_parquet(spark, root).sales_lines)
