"""The loyalty job's logical plan, stage by stage, as lazy DataFrames.

``Stages`` wires the operators together for one chain and day range. Nothing runs
until an output is written or collected; each property is one step of the plan,
and Catalyst optimizes whatever combination a caller asks for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.operators import allocate as A
from loyalflow.operators import basket as B
from loyalflow.operators import pos as P
from loyalflow.operators import publish as U
from loyalflow.operators import reconcile as R
from loyalflow.operators import scope as S
from loyalflow.sources.tables import Inputs


class Stages:
    """Lazy plan of one run."""

    def __init__(self, inputs: Inputs, cfg: LoadConfig):
        self.inputs = inputs
        self.cfg = cfg
        self.given: list[str] = []

    def using(self, **steps: DataFrame) -> Stages:
        """The same plan with tables, such as snapshots read back, in place of the named steps."""
        other = Stages(self.inputs, self.cfg)
        given = {name: frame for name, frame in self.__dict__.items() if name in self.given}
        other.given = [*self.given, *steps]
        other.__dict__.update(given | steps)
        return other

    @cached_property
    def days(self) -> DataFrame:
        return S.calendar_days(self.inputs.day_calendar, self.cfg.start_day, self.cfg.end_day)

    # POS side
    @cached_property
    def pos_keyed(self) -> DataFrame:
        return P.pos_ticket_keys(self.inputs.pos_lines, self.inputs.store_master, self.days, self.cfg)

    @cached_property
    def pos_staged(self) -> DataFrame:
        return P.stage_pos_lines(self.pos_keyed, self.cfg)

    # Sales side
    @cached_property
    def sales(self) -> DataFrame:
        return B.scan_sales(self.inputs.sales_lines, self.days, self.cfg)

    @cached_property
    def summary(self) -> DataFrame:
        return B.sales_summary(self.sales)

    @cached_property
    def eligible(self) -> DataFrame:
        return B.eligible_materials(self.sales, self.inputs.material_master, self.cfg)

    @cached_property
    def marked(self) -> DataFrame:
        return B.mark_eligible(self.summary, self.eligible)

    @cached_property
    def basket(self) -> DataFrame:
        return B.basket_build(self.marked.where("eligible"), self.cfg)

    @cached_property
    def loyalty(self) -> DataFrame:
        return B.loyalty_keys(self.basket)

    @cached_property
    def campaign(self) -> DataFrame:
        return B.campaign_discounts(self.summary)

    # Reconciliation
    @cached_property
    def facts(self) -> DataFrame:
        return R.key_facts(self.marked, self.pos_staged, self.days, require_pos_redemption=self.cfg.require_pos_redemption)

    @cached_property
    def recon(self) -> DataFrame:
        return R.reconciliation(self.facts)

    @cached_property
    def enriched(self) -> DataFrame:
        kept = R.with_key_facts(self.marked, self.pos_staged, require_pos_redemption=self.cfg.require_pos_redemption)
        return A.with_loyalty_discount_net(B.basket_build(kept, self.cfg, *R.FACT_COLUMNS))

    # Allocation
    @cached_property
    def target(self) -> DataFrame:
        i = self.inputs
        return A.ledger_target(i.ledger_entries, i.dim_day, i.dim_store, self.days, self.cfg)

    @cached_property
    def base(self) -> DataFrame:
        return A.allocation_base(self.enriched, self.days)

    @cached_property
    def allocated(self) -> DataFrame:
        return A.allocate(self.enriched, self.base, self.target)

    # Outputs
    @cached_property
    def accrual(self) -> DataFrame:
        return U.points_accrual(self.basket)

    @cached_property
    def redemption(self) -> DataFrame:
        return U.points_redemption(self.allocated)

    @cached_property
    def movements(self) -> DataFrame:
        return U.movements(self.redemption, self.accrual, self.cfg)

    @cached_property
    def fact(self) -> DataFrame:
        return U.lookup_surrogate_keys(self.movements, self.inputs.dim_store, self.inputs.dim_material)


def control_totals(pos_staged: DataFrame, basket: DataFrame, redemption: DataFrame, accrual: DataFrame,
                   target: DataFrame) -> DataFrame:
    """One row of control figures: each table's own sums, then one global aggregate over their tagged union.

    allocation_gap = allocation_target - redeemed net discount; sums of no rows are 0.
    """
    names = {
        "pos_points_earned": "bigint", "basket_rows": "bigint", "redeemed_points": "bigint",
        "redeemed_discount_gross": "decimal(18,2)", "redeemed_discount_net": "decimal(18,3)",
        "accrual_identified_net": "decimal(18,2)", "accrual_net": "decimal(18,2)",
        "accrual_points": "decimal(18,3)", "allocation_target": "decimal(18,2)",
    }

    def part(df: DataFrame, **cols) -> DataFrame:
        return df.agg(*[F.sum(c).alias(n) for n, c in cols.items()])

    union = (
        part(pos_staged, pos_points_earned=F.col("pos_points_earned"))
        .unionByName(part(basket, basket_rows=F.lit(1)), allowMissingColumns=True)
        .unionByName(part(redemption, redeemed_points=F.col("points_redeemed"),
                          redeemed_discount_gross=F.col("discount_gross"),
                          redeemed_discount_net=F.col("discount_net")), allowMissingColumns=True)
        .unionByName(part(accrual, accrual_identified_net=F.col("identified_net"),
                          accrual_net=F.col("net"), accrual_points=F.col("points_accrued")), allowMissingColumns=True)
        .unionByName(part(target, allocation_target=F.col("target")), allowMissingColumns=True)
    )
    totals = union.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast(t).alias(n) for n, t in names.items()])
    return totals.withColumn(
        "allocation_gap",
        (F.col("allocation_target") - F.col("redeemed_discount_net")).cast("decimal(18,3)"),
    )
