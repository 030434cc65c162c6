"""Run parameters and the business constants of the loyalty programme."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# The chain name whose sales carry chain code '01' and ledger chain 1; any other
# name maps to '02' and 2.
PRIMARY_CHAIN_NAME = "ALPHA"

# Stores that never take part in POS processing (they still accrue points).
EXCLUDED_STORES = ("X082", "HCHO", "MRFL", "PZNT", "S004")

# customer_type of an identified loyalty customer, and the loyalty promotion code.
IDENTIFIED_CUSTOMER = 1
LOYALTY_PROMO = 1

# Ticket amount that earns one natural point.
SPEND_PER_POINT = Decimal("7.5")

# The separate campaign: its promotion codes and its products (18-character codes).
CAMPAIGN_PROMOS = (139229, 139231, 139232, 139233, 139234, 139235, 139236, 139251)
CAMPAIGN_MATERIALS = (
    "000000000000732557",
    "000000000000732558",
    "000000000000732559",
    "000000000000732560",
    "000000000000732561",
    "000000000000732562",
    "000000000000732563",
    "000000000000732564",
)

# Sales tax divisor for taxed products, and the money value of one point.
TAX_DIVISOR = Decimal("1.18")
POINT_VALUE = Decimal("0.02625")

# POS store recodes, first match wins: a code starting with the prefix, an exact
# code, and the code that stands for a missing one.
POS_STORE_PREFIX_RULE = ("W", "TH2")
POS_STORE_EXACT_RULES = (("I01", "I02"),)
POS_STORE_NULL_CODE = "0"


@dataclass(frozen=True)
class LoadConfig:
    """Parameters of one run: a chain and an inclusive day range.

    ``start_day`` / ``end_day`` are yyyymmdd integers; ``None`` leaves that side of
    the range open, so the run covers every calendar day on that side.
    """

    chain_name: str = PRIMARY_CHAIN_NAME
    start_day: int | None = None
    end_day: int | None = None
    excluded_stores: tuple[str, ...] = EXCLUDED_STORES
    # A valid redemption needs the key in the POS feed; with this set it needs a POS
    # redemption line (promotion or points spent), not just any POS line.
    require_pos_redemption: bool = False

    @property
    def chain(self) -> str:
        return "01" if self.chain_name == PRIMARY_CHAIN_NAME else "02"

    @property
    def ledger_chain(self) -> int:
        return 1 if self.chain == "01" else 2

    def for_days(self, start_day: int | None, end_day: int | None) -> "LoadConfig":
        return replace(self, start_day=start_day, end_day=end_day)

    def for_day(self, day: int) -> "LoadConfig":
        return replace(self, start_day=day, end_day=day)
