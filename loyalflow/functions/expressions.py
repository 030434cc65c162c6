"""Column expressions of the loyalty job, all built from Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row.
Money stays in decimals; every rounding point rounds half away from zero
(Spark's ``round`` on decimals is HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C

MONEY = T.DecimalType(14, 2)
QTY = T.DecimalType(12, 3)
NET3 = T.DecimalType(12, 3)
AMOUNT2 = T.DecimalType(12, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chain_code(chain_name: str | Column) -> Column:
    """Chain name to the sales chain code: '01' for the primary chain, else '02'."""
    name = col(chain_name)
    return F.when(name == F.lit(C.PRIMARY_CHAIN_NAME), F.lit("01")).otherwise(F.lit("02"))


def ledger_chain(chain: str | Column) -> Column:
    """Sales chain code to the warehouse ledger chain number."""
    return F.when(col(chain) == F.lit("01"), F.lit(1)).otherwise(F.lit(2))


def normalize_pos_store(code: str | Column) -> Column:
    """Recode a (trimmed) POS store code to the store master's code, first match wins."""
    c = col(code)
    prefix, prefix_target = C.POS_STORE_PREFIX_RULE
    out = F.when(c.startswith(prefix), F.lit(prefix_target))
    for source, target in C.POS_STORE_EXACT_RULES:
        out = out.when(c == F.lit(source), F.lit(target))
    return out.when(c.isNull(), F.lit(C.POS_STORE_NULL_CODE)).otherwise(c)


def month_key(day: str | Column = "day") -> Column:
    """yyyymmdd to yyyymm (integer division of a positive key)."""
    return F.floor(col(day) / F.lit(100)).cast("int")


def ticket_key(store, day, register, ticket_no, sale_time) -> Column:
    """store-yyyymmdd-register-ticket_no-HHMM; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) so that a NULL part nulls the key.
    """
    t = col(sale_time)
    return F.concat(
        col(store), F.lit("-"), col(day).cast("string"), F.lit("-"), col(register), F.lit("-"),
        col(ticket_no), F.lit("-"), F.substring(t, 1, 2), F.substring(t, 4, 2),
    )


def line_key(ticket="ticket", material="material") -> Column:
    """Display key of a ticket line: ticket and product concatenated without a separator.

    Joins never use it (two different lines can share a concatenation); they compare
    the two columns.
    """
    return F.concat(col(ticket), col(material))


def ticket_day(ticket: str | Column = "ticket") -> Column:
    """The sale day embedded in a ticket key (characters 6 to 13), NULL if unreadable."""
    return F.substring(col(ticket), 6, 8).try_cast("int")


def ticket_store(ticket: str | Column = "ticket") -> Column:
    """The store code embedded in a ticket key (characters 1 to 4)."""
    return F.substring(col(ticket), 1, 4)


def natural_points(customer_type, ticket_total) -> Column:
    """One point per 7.5 of ticket amount, truncated toward zero, for identified tickets."""
    points = (col(ticket_total) / F.lit(C.SPEND_PER_POINT)).cast("int")
    return F.when(col(customer_type) == F.lit(C.IDENTIFIED_CUSTOMER), points).otherwise(
        F.when(col(ticket_total).isNotNull(), F.lit(0))
    )


def prorated_points_exact(points, gross, ticket_total) -> Column:
    """points x gross / ticket_total in decimals (multiply first); NULL when the total is 0."""
    return F.try_divide(col(points).cast(T.DecimalType(10, 0)) * col(gross), col(ticket_total))


def ticket_share(gross, ticket_total) -> Column:
    return F.try_divide(col(gross), col(ticket_total)).cast("double")


def round_to(c: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Round half away from zero to ``scale`` places and cast to ``dtype``."""
    return F.round(c, scale).cast(dtype)


def net_discount_fixed(discount, net, gross) -> Column:
    """Discount without sales tax: unchanged on tax-exempt lines (net = gross), else / 1.18.

    NULL becomes 0; the result has three decimals.
    """
    d = col(discount)
    value = F.when(col(net) == col(gross), d).otherwise(d / F.lit(C.TAX_DIVISOR))
    return F.coalesce(round_to(value, 3, NET3), F.lit(Decimal("0.000")).cast(NET3))


def tax_share(net, gross) -> Column:
    """1 - net / gross at three decimals; NULL when gross is 0."""
    return round_to(F.lit(1) - F.try_divide(col(net), col(gross)), 3, NET3)


def net_discount_implied(discount, share) -> Column:
    """discount x (1 - tax share) at three decimals, NULL as 0."""
    value = col(discount) * (F.lit(1) - col(share))
    return F.coalesce(round_to(value, 3, NET3), F.lit(Decimal("0.000")).cast(NET3))


def points_value(points) -> Column:
    """Money value of spent points at the fixed value per point, NULL as 0."""
    value = col(points).cast(T.DecimalType(10, 0)) * F.lit(C.POINT_VALUE)
    return F.coalesce(round_to(value, 3, NET3), F.lit(Decimal("0.000")).cast(NET3))


def zero(dtype: T.DataType) -> Column:
    return F.lit(0).cast(dtype)
