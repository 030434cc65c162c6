"""Reference SQL for the jobs in ``jobs.py``, written for DuckDB over the input tables
registered as views under their own names. Tests compare each job with its SQL.

The SQL states each result independently of the Spark plan: exact money arithmetic
is done in integer cents / thousandths, with ``round half away from zero`` written
as ``sign(n)*sign(d)*((2|n|+|d|) // (2|d|))``, because DuckDB divides decimals as
doubles. Default run: chain ALPHA (code '01', ledger chain 1) over every calendar day.
"""

from __future__ import annotations


def _hround(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero (both sides integer expressions)."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


_CENTS = "CAST(({x}) * 100 AS BIGINT)"


def _cents(x: str) -> str:
    return _CENTS.format(x=x)


RUN_CTES = f"""
days AS (
  SELECT DISTINCT day, day // 100 AS month FROM day_calendar WHERE day IS NOT NULL
),
stores AS (
  SELECT rtrim(store, ' ') AS store, rtrim(pos_store, ' ') AS pos_store
  FROM store_master
  WHERE rtrim(chain_name, ' ') = 'ALPHA' AND store IS NOT NULL
    AND rtrim(store, ' ') NOT IN ('X082', 'HCHO', 'MRFL', 'PZNT', 'S004')
),
pos AS (
  SELECT day,
    CASE WHEN rtrim(pos_store, ' ') LIKE 'W%' THEN 'TH2'
         WHEN rtrim(pos_store, ' ') = 'I01' THEN 'I02'
         WHEN pos_store IS NULL THEN '0'
         ELSE rtrim(pos_store, ' ') END AS pos_store,
    sale_time, rtrim(register, ' ') AS register, rtrim(ticket_no, ' ') AS ticket_no,
    rtrim(cashier, ' ') AS cashier, rtrim(material, ' ') AS material, promo,
    pos_points_earned, points_redeemed, promo_units
  FROM pos_lines WHERE day IN (SELECT day FROM days)
),
keyed AS (
  SELECT p.day, p.day // 100 AS month, s.store, p.pos_store, p.register, p.ticket_no, p.sale_time,
    s.store || '-' || CAST(p.day AS VARCHAR) || '-' || p.register || '-' || p.ticket_no || '-'
      || substr(p.sale_time, 1, 2) || substr(p.sale_time, 4, 2) AS ticket,
    p.material, p.promo, p.pos_points_earned, p.points_redeemed, p.promo_units, p.cashier
  FROM pos p JOIN stores s ON p.pos_store = s.pos_store
),
pos_clean AS (
  SELECT DISTINCT day, month, store, pos_store, register, ticket_no, sale_time, ticket, material,
    pos_points_earned, points_redeemed, promo_units
  FROM keyed WHERE material IS NOT NULL AND material <> ''
),
pos_red_keys AS (
  SELECT DISTINCT ticket, material FROM keyed
  WHERE material IS NOT NULL AND material <> '' AND ticket IS NOT NULL
    AND (promo = 1 OR points_redeemed > 0)
),
staged AS (
  SELECT c.day, c.month, '01' AS chain, c.pos_store, c.store, c.register, c.ticket_no, c.sale_time,
    c.ticket, c.material, c.pos_points_earned, c.points_redeemed, c.promo_units,
    (r.ticket IS NOT NULL) AS is_redemption
  FROM pos_clean c LEFT JOIN pos_red_keys r ON c.ticket = r.ticket AND c.material = r.material
),
sales AS (
  SELECT day, rtrim(chain, ' ') AS chain, rtrim(store, ' ') AS store, customer_type,
    rtrim(customer, ' ') AS customer, rtrim(card, ' ') AS card, rtrim(ticket, ' ') AS ticket,
    rtrim(material, ' ') AS material, promo, gross, net, margin, quantity, discount, ticket_total
  FROM sales_lines
  WHERE rtrim(chain, ' ') = '01' AND day IN (SELECT day FROM days)
),
master AS (
  SELECT DISTINCT rtrim(material, ' ') AS material FROM material_master WHERE material IS NOT NULL
),
eligible AS (
  SELECT DISTINCT day, material FROM sales
  WHERE customer_type = 1 AND material IN (SELECT material FROM master)
),
basket_sum AS (
  SELECT day, customer_type, store, customer, ticket, ticket_total, card, material,
    sum(gross) AS gross, sum(net) AS net, sum(margin) AS margin, sum(quantity) AS quantity,
    sum(discount) AS discount,
    coalesce(sum(CASE WHEN promo = 1 THEN discount END), 0) AS loyalty_discount
  FROM sales s
  WHERE EXISTS (SELECT 1 FROM eligible e WHERE e.day = s.day AND e.material = s.material)
  GROUP BY ALL
),
basket AS (
  SELECT *,
    day // 100 AS month, '01' AS chain,
    CASE WHEN customer_type = 1 THEN net ELSE 0 END AS identified_net,
    CASE WHEN customer_type = 1 THEN CAST({_cents('ticket_total')} // 750 AS INTEGER)
         ELSE 0 END AS natural_points
  FROM basket_sum
),
basket_pts AS (
  SELECT *,
    CASE WHEN ticket_total = 0 THEN NULL
         ELSE natural_points * CAST(gross AS DOUBLE) / CAST(ticket_total AS DOUBLE) END AS points_accrued,
    CASE WHEN ticket_total = 0 THEN CAST(0 AS HUGEINT)
         ELSE {_hround('CAST(natural_points AS HUGEINT) * ' + _cents('gross') + ' * CAST(10000000000000 AS HUGEINT)', _cents('ticket_total'))}
    END AS points_e13,
    CASE WHEN net = gross THEN {_cents('loyalty_discount')} * 10
         ELSE {_hround(_cents('loyalty_discount') + ' * 1000', '118')} END AS ldn_milli
  FROM basket
),
loyalty AS (
  SELECT ticket, material, count(*) AS lines FROM sales s
  WHERE promo = 1 AND EXISTS (SELECT 1 FROM eligible e WHERE e.day = s.day AND e.material = s.material)
  GROUP BY ticket, material
),
campaign AS (
  SELECT ticket, material, sum(discount) AS campaign_discount FROM sales
  WHERE promo IN (139229, 139231, 139232, 139233, 139234, 139235, 139236, 139251)
    AND material IN ('000000000000732557', '000000000000732558', '000000000000732559',
                     '000000000000732560', '000000000000732561', '000000000000732562',
                     '000000000000732563', '000000000000732564')
  GROUP BY ticket, material
),
s_keys AS (SELECT DISTINCT ticket, material FROM basket),
p_keys AS (SELECT DISTINCT ticket, material FROM staged WHERE ticket IS NOT NULL),
n_keys AS (SELECT DISTINCT ticket, material FROM staged WHERE ticket IS NOT NULL AND NOT is_redemption),
n_universe AS (
  SELECT ticket, material FROM n_keys
  WHERE TRY_CAST(substr(ticket, 6, 8) AS INTEGER) IN (SELECT day FROM days)
),
universe AS (
  SELECT ticket, material FROM loyalty
  UNION SELECT ticket, material FROM campaign
  UNION SELECT ticket, material FROM n_universe
),
recon_flags AS (
  SELECT u.ticket, u.material,
    EXISTS (SELECT 1 FROM campaign x WHERE x.ticket = u.ticket AND x.material = u.material) AS is_campaign,
    EXISTS (SELECT 1 FROM loyalty x WHERE x.ticket = u.ticket AND x.material = u.material) AS is_loyalty,
    EXISTS (SELECT 1 FROM s_keys x WHERE x.ticket = u.ticket AND x.material = u.material) AS in_sales,
    EXISTS (SELECT 1 FROM p_keys x WHERE x.ticket = u.ticket AND x.material = u.material) AS in_pos,
    EXISTS (SELECT 1 FROM n_keys x WHERE x.ticket = u.ticket AND x.material = u.material) AS pos_non_redemption,
    EXISTS (SELECT 1 FROM n_universe x WHERE x.ticket = u.ticket AND x.material = u.material) AS from_pos
  FROM universe u
),
recon AS (
  SELECT *,
    in_sales AND NOT (is_loyalty OR is_campaign) AS other_concept,
    is_loyalty AND in_sales AND in_pos AS valid,
    is_loyalty AND in_sales AND in_pos AND NOT is_campaign AS publishable
  FROM recon_flags
),
pos_pick AS (
  SELECT ticket, material, pos_points_earned, points_redeemed, promo_units FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket, material
      ORDER BY points_redeemed DESC NULLS LAST, pos_points_earned DESC NULLS LAST,
               promo_units DESC NULLS LAST) AS rn
    FROM staged WHERE is_redemption
  ) WHERE rn = 1
),
enriched AS (
  SELECT b.*,
    coalesce(r.valid, false) AS valid,
    coalesce(r.publishable, false) AS publishable,
    coalesce(r.is_campaign, false) AS is_campaign_key,
    c.campaign_discount,
    pp.ticket IS NOT NULL AS matched,
    CASE WHEN pp.ticket IS NULL THEN 0 ELSE pp.pos_points_earned END AS pos_points_copied,
    CASE WHEN pp.ticket IS NULL THEN 0 ELSE pp.points_redeemed END AS points_redeemed_copied,
    CASE WHEN pp.ticket IS NULL THEN 0 ELSE pp.promo_units END AS promo_units_copied
  FROM basket_pts b
  LEFT JOIN recon r ON b.ticket = r.ticket AND b.material = r.material
  LEFT JOIN campaign c ON b.ticket = c.ticket AND b.material = c.material
  LEFT JOIN pos_pick pp ON b.ticket = pp.ticket AND b.material = pp.material
),
base AS (
  SELECT d.day,
    coalesce({_hround('v.ldn_sum', '10')}, 0) AS base_cents,
    coalesce(v.valid_rows, 0) AS valid_rows
  FROM days d LEFT JOIN (
    SELECT day, sum(ldn_milli) AS ldn_sum, count(*) AS valid_rows FROM enriched WHERE valid GROUP BY day
  ) v ON d.day = v.day
),
ledger_days AS (
  SELECT l.day, -sum(l.loyalty_net) AS target FROM ledger_entries l
  WHERE l.day IN (SELECT day FROM days) AND l.day IN (SELECT day FROM dim_day)
    AND l.store_sk IN (SELECT store_sk FROM dim_store WHERE ledger_chain = 1)
  GROUP BY l.day
),
target AS (
  SELECT d.day, t.target, {_cents('t.target')} AS target_cents
  FROM days d LEFT JOIN ledger_days t ON d.day = t.day
),
allocated AS (
  SELECT e.*, b.base_cents, t.target, t.target_cents,
    CASE WHEN e.valid AND b.base_cents <> 0 AND t.target_cents IS NOT NULL
         THEN {_hround('CAST(e.ldn_milli AS HUGEINT) * t.target_cents', 'b.base_cents')}
         ELSE 0 END AS allocated_milli
  FROM enriched e JOIN base b ON e.day = b.day JOIN target t ON e.day = t.day
),
accrual AS (
  SELECT day, day // 100 AS month, store, material, customer, customer_type, '1' AS movement_type,
    CAST({_hround('sum(points_e13)', 'CAST(10000000000 AS HUGEINT)')} * 0.001 AS DECIMAL(12, 3)) AS points_accrued,
    CAST(sum(net) AS DECIMAL(14, 2)) AS net,
    CAST(CASE WHEN customer_type = 1 THEN sum(net) ELSE 0 END AS DECIMAL(14, 2)) AS identified_net,
    ticket
  FROM basket_pts
  GROUP BY day, store, material, customer, customer_type, ticket, net
),
redemption AS (
  SELECT day, day // 100 AS month, store, material, ticket, customer, customer_type, '0' AS movement_type,
    CAST(sum(loyalty_discount) AS DECIMAL(14, 2)) AS discount_gross,
    CAST(sum(allocated_milli) * 0.001 AS DECIMAL(12, 3)) AS discount_net,
    CAST(sum(points_redeemed_copied) AS BIGINT) AS points_redeemed,
    CAST(sum(net) AS DECIMAL(14, 2)) AS net,
    CAST(CASE WHEN customer_type = 1 THEN sum(net) ELSE 0 END AS DECIMAL(14, 2)) AS identified_net
  FROM allocated WHERE publishable
  GROUP BY day, store, material, ticket, customer, customer_type
),
movements AS (
  SELECT day, month, '01' AS chain, store, material, ticket, customer, discount_gross, discount_net,
    identified_net, net, points_redeemed, CAST(0 AS DECIMAL(12, 3)) AS points_accrued, movement_type
  FROM redemption
  UNION ALL
  SELECT day, month, '01' AS chain, store, material, ticket, customer, CAST(0 AS DECIMAL(14, 2)),
    CAST(0 AS DECIMAL(12, 3)), identified_net, net, CAST(0 AS BIGINT), points_accrued, movement_type
  FROM accrual
),
fact AS (
  SELECT m.day, m.month, ds.store_sk, dm.material_sk, m.discount_gross, m.discount_net,
    m.identified_net, m.net, m.points_redeemed, m.points_accrued, m.movement_type
  FROM movements m
  LEFT JOIN (SELECT rtrim(store, ' ') AS store, store_sk FROM dim_store) ds ON m.store = ds.store
  LEFT JOIN (SELECT rtrim(material, ' ') AS material, material_sk FROM dim_material) dm ON m.material = dm.material
)
"""


def _with(select: str) -> str:
    """A query over the run's CTEs; a leading ``WITH a AS (...), ...`` in ``select`` extends them."""
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {RUN_CTES},\n{body[5:]}"
    return f"WITH {RUN_CTES}\n{select}"


BASKET_KEY = "day, customer_type, store, customer, ticket, ticket_total, card, material"

CALENDAR_DAYS_SQL = _with("SELECT day, month FROM days")

SCOPED_STORES_SQL = """
SELECT rtrim(store, ' ') AS store, store_name, rtrim(chain_name, ' ') AS chain_name,
  rtrim(pos_store, ' ') AS pos_store, store_region
FROM store_master
WHERE rtrim(chain_name, ' ') = 'ALPHA' AND store IS NOT NULL
  AND rtrim(store, ' ') NOT IN ('X082', 'HCHO', 'MRFL', 'PZNT', 'S004')
"""

CHAIN_CODES_SQL = """
SELECT rtrim(chain_name, ' ') AS chain_name,
  CASE WHEN rtrim(chain_name, ' ') = 'ALPHA' THEN '01' ELSE '02' END AS chain,
  CASE WHEN rtrim(chain_name, ' ') = 'ALPHA' THEN 1 ELSE 2 END AS ledger_chain,
  count(*) AS stores
FROM store_master GROUP BY 1
"""

PERIOD_INDEX_SQL = _with("""
SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS rn, days
FROM (SELECT month, count(*) AS days FROM days GROUP BY month) ORDER BY month
""")

POS_STORE_NORMALIZATION_SQL = """
SELECT rtrim(pos_store, ' ') AS raw_pos_store,
  CASE WHEN rtrim(pos_store, ' ') LIKE 'W%' THEN 'TH2'
       WHEN rtrim(pos_store, ' ') = 'I01' THEN 'I02'
       WHEN pos_store IS NULL THEN '0'
       ELSE rtrim(pos_store, ' ') END AS pos_store,
  count(*) AS lines
FROM pos_lines GROUP BY 1, 2
"""

POS_TICKET_KEYS_SQL = _with("""
SELECT day, month, store, pos_store, register, ticket_no, sale_time, ticket, material, promo,
  pos_points_earned, points_redeemed, promo_units
FROM keyed
""")

POS_REDEMPTION_KEYS_SQL = _with("""
SELECT day, store, ticket, material,
  bool_or(coalesce(promo = 1, false)) AS by_promo,
  bool_or(coalesce(points_redeemed > 0, false)) AS by_points
FROM keyed WHERE promo = 1 OR points_redeemed > 0
GROUP BY day, store, ticket, material
""")

POS_CLEAN_LINES_SQL = _with("""
SELECT day, month, store, pos_store, register, ticket_no, sale_time, ticket, material,
  pos_points_earned, points_redeemed, promo_units, count(*) AS copies
FROM keyed WHERE material IS NOT NULL AND material <> ''
GROUP BY ALL
""")

POS_FEED_STAGING_SQL = _with("SELECT * FROM staged")

ELIGIBLE_MATERIALS_SQL = _with("SELECT '01' AS chain, day, material FROM eligible")

BASKET_BUILD_SQL = _with("""
SELECT day, month, chain, customer_type, store, customer, ticket, card, material, ticket_total,
  CAST(gross AS DECIMAL(14, 2)) AS gross, CAST(net AS DECIMAL(14, 2)) AS net,
  CAST(margin AS DECIMAL(14, 2)) AS margin, CAST(quantity AS DECIMAL(12, 3)) AS quantity,
  CAST(discount AS DECIMAL(14, 2)) AS discount, CAST(loyalty_discount AS DECIMAL(14, 2)) AS loyalty_discount,
  CAST(identified_net AS DECIMAL(14, 2)) AS identified_net, natural_points, points_accrued
FROM basket_pts
""")

LOYALTY_KEYS_SQL = _with("SELECT ticket, material, lines FROM loyalty")

CAMPAIGN_DISCOUNTS_SQL = _with(
    "SELECT ticket, material, CAST(campaign_discount AS DECIMAL(14, 2)) AS campaign_discount FROM campaign"
)

NATURAL_POINTS_SQL = _with(f"""
SELECT DISTINCT ticket, customer_type, ticket_total,
  CASE WHEN ticket_total IS NULL THEN NULL
       WHEN customer_type = 1 THEN CAST({_cents('ticket_total')} // 750 AS INTEGER) ELSE 0 END AS natural_points
FROM sales
""")

PRORATED_POINTS_SQL = _with(f"""
SELECT {BASKET_KEY},
  CASE WHEN ticket_total = 0 THEN NULL ELSE CAST(gross AS DOUBLE) / CAST(ticket_total AS DOUBLE) END AS ticket_share,
  points_accrued
FROM basket_pts
""")

REDEMPTION_RECONCILIATION_SQL = _with("""
SELECT ticket, material, is_campaign, is_loyalty, in_sales, in_pos, pos_non_redemption,
  other_concept, valid, publishable
FROM recon
""")

RECON_UNIVERSE_SQL = _with(
    "SELECT ticket, material, is_loyalty AS from_loyalty, is_campaign AS from_campaign, from_pos FROM recon"
)

PROMOTED_KEYS_SQL = _with("""
SELECT ticket, material,
  EXISTS (SELECT 1 FROM loyalty x WHERE x.ticket = k.ticket AND x.material = k.material) AS is_loyalty,
  EXISTS (SELECT 1 FROM campaign x WHERE x.ticket = k.ticket AND x.material = k.material) AS is_campaign
FROM (SELECT ticket, material FROM loyalty UNION SELECT ticket, material FROM campaign) k
""")

OTHER_CONCEPT_KEYS_SQL = _with("SELECT ticket, material, in_pos FROM recon WHERE other_concept")

POS_POINTS_LOOKUP_SQL = _with(f"""
SELECT {BASKET_KEY}, matched, pos_points_copied AS pos_points_earned,
  points_redeemed_copied AS points_redeemed, CAST(promo_units_copied AS DECIMAL(12, 3)) AS promo_units
FROM enriched
""")

VALID_CASES_SQL = _with(f"SELECT {BASKET_KEY}, valid FROM enriched")

PUBLISHABLE_KEYS_SQL = _with("""
SELECT r.ticket, r.material, count(*) AS basket_rows
FROM recon r JOIN basket b ON r.ticket = b.ticket AND r.material = b.material
WHERE r.publishable GROUP BY r.ticket, r.material
""")

LEDGER_TARGET_SQL = _with("SELECT day, CAST(target AS DECIMAL(12, 2)) AS target FROM target")

ALLOCATION_BASE_SQL = _with(
    "SELECT day, CAST(base_cents * 0.01 AS DECIMAL(12, 2)) AS base, CAST(valid_rows AS BIGINT) AS valid_rows FROM base"
)

DISCOUNT_ALLOCATION_SQL = _with(f"""
SELECT {BASKET_KEY}, valid, CAST(ldn_milli * 0.001 AS DECIMAL(12, 3)) AS loyalty_discount_net,
  CAST(base_cents * 0.01 AS DECIMAL(12, 2)) AS base, CAST(target AS DECIMAL(12, 2)) AS target,
  CAST(allocated_milli * 0.001 AS DECIMAL(12, 3)) AS allocated
FROM allocated
""")

POINTS_ACCRUAL_SQL = _with("SELECT * FROM accrual")

POINTS_REDEMPTION_SQL = _with("SELECT * FROM redemption")

MOVEMENTS_STAGE_LOAD_SQL = _with("SELECT * FROM movements")

FACT_LOAD_SQL = _with("SELECT * FROM fact")

CONTROL_TOTALS_SQL = _with("""
SELECT
  CAST(coalesce((SELECT sum(pos_points_earned) FROM staged), 0) AS BIGINT) AS pos_points_earned,
  CAST((SELECT count(*) FROM basket) AS BIGINT) AS basket_rows,
  CAST(coalesce((SELECT sum(points_redeemed) FROM redemption), 0) AS BIGINT) AS redeemed_points,
  CAST(coalesce((SELECT sum(discount_gross) FROM redemption), 0) AS DECIMAL(18, 2)) AS redeemed_discount_gross,
  CAST(coalesce((SELECT sum(discount_net) FROM redemption), 0) AS DECIMAL(18, 3)) AS redeemed_discount_net,
  CAST(coalesce((SELECT sum(identified_net) FROM accrual), 0) AS DECIMAL(18, 2)) AS accrual_identified_net,
  CAST(coalesce((SELECT sum(net) FROM accrual), 0) AS DECIMAL(18, 2)) AS accrual_net,
  CAST(coalesce((SELECT sum(points_accrued) FROM accrual), 0) AS DECIMAL(18, 3)) AS accrual_points,
  CAST(coalesce((SELECT sum(target) FROM target), 0) AS DECIMAL(18, 2)) AS allocation_target,
  CAST(coalesce((SELECT sum(target) FROM target), 0)
       - coalesce((SELECT sum(discount_net) FROM redemption), 0) AS DECIMAL(18, 3)) AS allocation_gap
""")

LOYALTY_POINTS_LOAD_SQL = FACT_LOAD_SQL

TICKET_ROLLUP_SQL = _with("""
SELECT day, month, chain, customer_type, store, customer, ticket, card, natural_points,
  pos_points_copied AS pos_points_earned,
  CAST(sum(net) AS DECIMAL(14, 2)) AS net,
  CAST(CASE WHEN customer_type = 1 THEN sum(net) ELSE 0 END AS DECIMAL(14, 2)) AS identified_net,
  CAST(sum(margin) AS DECIMAL(14, 2)) AS margin, CAST(sum(gross) AS DECIMAL(14, 2)) AS gross,
  CAST(sum(discount) AS DECIMAL(14, 2)) AS discount, sum(points_accrued) AS points_accrued
FROM (SELECT *, net AS row_net FROM enriched)
GROUP BY day, month, chain, customer_type, store, customer, ticket, card, natural_points, pos_points_copied, row_net
""")

POS_TICKET_POINTS_SQL = _with("""
SELECT DISTINCT day, month, is_redemption, store, ticket, pos_points_earned FROM staged
WHERE ticket IN (SELECT ticket FROM basket)
""")

MATERIAL_COVERAGE_SQL = _with("""
SELECT
  (SELECT count(DISTINCT material) FROM eligible) AS eligible_materials,
  (SELECT count(DISTINCT material) FROM master) AS master_materials,
  (SELECT count(DISTINCT material) FROM sales WHERE material NOT IN (SELECT material FROM master)) AS sold_not_in_master
""")

_TAX_MILLI = f"CASE WHEN gross = 0 THEN NULL ELSE {_hround('(' + _cents('gross') + ' - ' + _cents('net') + ') * 1000', _cents('gross'))} END"

TAX_SHARE_DISCOUNTS_SQL = _with(f"""
SELECT {BASKET_KEY},
  CAST(tax_milli * 0.001 AS DECIMAL(12, 3)) AS tax_share,
  CAST(coalesce({_hround(_cents('loyalty_discount') + ' * (1000 - tax_milli)', '100')}, 0) * 0.001 AS DECIMAL(12, 3)) AS loyalty_net_implied,
  CAST(coalesce({_hround(_cents('coalesce(campaign_discount, 0)') + ' * (1000 - tax_milli)', '100')}, 0) * 0.001 AS DECIMAL(12, 3)) AS campaign_net_implied
FROM (SELECT *, {_TAX_MILLI} AS tax_milli FROM enriched)
""")

CAMPAIGN_NET_DISCOUNTS_SQL = _with(f"""
SELECT {BASKET_KEY}, CAST(campaign_discount AS DECIMAL(14, 2)) AS campaign_discount,
  CAST(CASE WHEN net = gross THEN {_cents('campaign_discount')} * 10
            ELSE {_hround(_cents('campaign_discount') + ' * 1000', '118')} END * 0.001 AS DECIMAL(12, 3)) AS campaign_net
FROM enriched WHERE is_campaign_key
""")

REDEEMED_POINTS_VALUE_SQL = _with(f"""
SELECT {BASKET_KEY}, points_redeemed_copied AS points_redeemed,
  CAST(coalesce({_hround('CAST(points_redeemed_copied AS BIGINT) * 2625', '100')}, 0) * 0.001 AS DECIMAL(12, 3)) AS points_value
FROM enriched
""")

REDEEMABLE_MATERIALS_SQL = _with(f"""
SELECT {BASKET_KEY},
  EXISTS (SELECT 1 FROM enriched p WHERE p.publishable AND p.day = e.day AND p.material = e.material) AS redeemable
FROM enriched e
""")

DOUBLE_COUNTED_POS_POINTS_SQL = _with("""
SELECT ticket, material, count(*) AS basket_rows,
  count(DISTINCT card) + max(CASE WHEN card IS NULL THEN 1 ELSE 0 END) AS cards,
  max(points_redeemed_copied) AS points_redeemed_copied,
  CAST(sum(points_redeemed_copied) AS BIGINT) AS points_redeemed_summed
FROM enriched GROUP BY ticket, material HAVING count(*) > 1
""")

CONFLICTING_POS_ROWS_SQL = _with("""
SELECT s.ticket, s.material, count(*) AS versions,
  any_value(p.points_redeemed) AS chosen_points_redeemed,
  any_value(p.pos_points_earned) AS chosen_points_earned,
  any_value(p.promo_units) AS chosen_promo_units,
  min(s.points_redeemed) AS min_points_redeemed, max(s.points_redeemed) AS max_points_redeemed
FROM staged s JOIN pos_pick p ON s.ticket = p.ticket AND s.material = p.material
WHERE s.is_redemption
GROUP BY s.ticket, s.material HAVING count(*) >= 2
""")

POS_SALES_REDEMPTION_MISMATCH_SQL = _with("""
SELECT day, CASE WHEN day IS NOT NULL THEN substr(ticket, 1, 4) END AS store,
  count(*) FILTER (WHERE coalesce(is_loyalty, false) AND NOT coalesce(in_pos, false)) AS loyalty_not_in_pos,
  count(*) FILTER (WHERE coalesce(is_loyalty, false) AND coalesce(pos_non_redemption, false)) AS loyalty_as_non_redemption,
  count(*) FILTER (WHERE pos_red AND NOT coalesce(is_loyalty, false)) AS pos_redemption_no_promo,
  count(*) FILTER (WHERE coalesce(valid, false)) AS valid
FROM (
  SELECT coalesce(r.ticket, k.ticket) AS ticket, coalesce(r.material, k.material) AS material,
    TRY_CAST(substr(coalesce(r.ticket, k.ticket), 6, 8) AS INTEGER) AS day,
    r.is_loyalty, r.in_pos, r.pos_non_redemption, r.valid, k.marker IS NOT NULL AS pos_red
  FROM recon r
  FULL OUTER JOIN (SELECT DISTINCT ticket, material, true AS marker FROM keyed
                   WHERE promo = 1 OR points_redeemed > 0) k
    ON r.ticket = k.ticket AND r.material = k.material
)
GROUP BY 1, 2
""")

CAMPAIGN_LOYALTY_OVERLAP_SQL = _with("""
SELECT a.ticket, a.material, CAST(sum(a.ldn_milli) * 0.001 AS DECIMAL(18, 3)) AS loyalty_discount_net,
  CAST(sum(a.allocated_milli) * 0.001 AS DECIMAL(18, 3)) AS allocated,
  CAST(any_value(c.campaign_discount) AS DECIMAL(14, 2)) AS campaign_discount
FROM allocated a
JOIN recon r ON a.ticket = r.ticket AND a.material = r.material AND r.valid AND r.is_campaign
LEFT JOIN campaign c ON a.ticket = c.ticket AND a.material = c.material
GROUP BY a.ticket, a.material
""")

LEDGER_ALLOCATION_GAP_SQL = _with("""
SELECT b.day, CAST(t.target AS DECIMAL(12, 2)) AS target, CAST(b.base_cents * 0.01 AS DECIMAL(12, 2)) AS base,
  CAST(coalesce(v.allocated_valid, 0) * 0.001 AS DECIMAL(18, 3)) AS allocated_valid,
  CAST(coalesce(v.allocated_campaign, 0) * 0.001 AS DECIMAL(18, 3)) AS allocated_campaign,
  CAST(coalesce(p.published, 0) AS DECIMAL(18, 3)) AS published,
  CAST(t.target - coalesce(p.published, 0) AS DECIMAL(18, 3)) AS gap,
  CAST(CASE WHEN b.base_cents = 0 AND t.target IS NOT NULL THEN t.target ELSE 0 END AS DECIMAL(12, 2)) AS unallocated
FROM base b JOIN target t ON b.day = t.day
LEFT JOIN (
  SELECT day, sum(allocated_milli) AS allocated_valid,
    sum(CASE WHEN is_campaign_key THEN allocated_milli END) AS allocated_campaign
  FROM allocated WHERE valid GROUP BY day
) v ON b.day = v.day
LEFT JOIN (SELECT day, sum(discount_net) AS published FROM redemption GROUP BY day) p ON b.day = p.day
""")

LEDGER_STORE_DAY_BALANCE_SQL = _with("""
SELECT coalesce(l.day, c.day) AS day, coalesce(l.store_sk, c.store_sk) AS store_sk,
  CAST(-l.ln AS DECIMAL(18, 2)) AS ledger_loyalty,
  CAST(coalesce(c.computed_milli, 0) * 0.001 AS DECIMAL(18, 3)) AS computed,
  CAST(-l.ln - coalesce(c.computed_milli, 0) * 0.001 AS DECIMAL(18, 3)) AS difference
FROM (
  SELECT day, store_sk, sum(loyalty_net) AS ln FROM ledger_entries
  WHERE day IN (SELECT day FROM days) AND day IN (SELECT day FROM dim_day)
    AND store_sk IN (SELECT store_sk FROM dim_store WHERE ledger_chain = 1)
  GROUP BY day, store_sk
) l
FULL OUTER JOIN (
  SELECT e.day, d.store_sk, sum(e.ldn_milli) AS computed_milli
  FROM enriched e JOIN (SELECT rtrim(store, ' ') AS store, store_sk FROM dim_store) d ON e.store = d.store
  GROUP BY e.day, d.store_sk
) c ON l.day = c.day AND l.store_sk = c.store_sk
""")

POS_POINTS_AUDIT_SQL = _with(f"""
SELECT * FROM (
  SELECT p.ticket, p.pos_points, p.pos_point_values, n.natural_points,
    p.pos_points - n.natural_points AS difference
  FROM (SELECT ticket, max(pos_points_earned) AS pos_points, count(DISTINCT pos_points_earned) AS pos_point_values
        FROM staged WHERE ticket IS NOT NULL GROUP BY ticket) p
  JOIN (SELECT ticket, max(CASE WHEN ticket_total IS NULL THEN NULL
                               WHEN customer_type = 1 THEN CAST({_cents('ticket_total')} // 750 AS INTEGER)
                               ELSE 0 END) AS natural_points
        FROM sales GROUP BY ticket) n ON p.ticket = n.ticket
)
WHERE difference <> 0 OR pos_point_values > 1 OR pos_points IS NULL
""")

IDENTIFIED_SALES_SHARE_SQL = _with("""
SELECT day, store, CAST(sum(net) AS DECIMAL(18, 2)) AS net,
  CAST(coalesce(sum(net) FILTER (WHERE customer_type = 1), 0) AS DECIMAL(18, 2)) AS identified_net,
  CASE WHEN sum(net) = 0 THEN NULL
       ELSE CAST(coalesce(sum(net) FILTER (WHERE customer_type = 1), 0) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS share,
  count(DISTINCT ticket) AS tickets,
  count(DISTINCT ticket) FILTER (WHERE customer_type = 1) AS identified_tickets
FROM sales GROUP BY day, store
""")

CASHIER_REDEMPTION_OUTLIERS_SQL = _with("""
WITH lines AS (
  SELECT store, cashier, ticket, material, bool_or(coalesce(points_redeemed > 0, false)) AS red
  FROM keyed WHERE cashier IS NOT NULL AND material IS NOT NULL AND material <> ''
  GROUP BY store, cashier, ticket, material
), per AS (
  SELECT store, cashier, count(*) AS lines, count(*) FILTER (WHERE red) AS redemption_lines,
    CAST(count(*) FILTER (WHERE red) AS DOUBLE) / count(*) AS share
  FROM lines GROUP BY store, cashier HAVING count(*) >= 20
), stats AS (
  SELECT store, avg(share) AS mean, stddev_pop(share) AS sd FROM per GROUP BY store
)
SELECT p.store, p.cashier, p.lines, p.redemption_lines, p.share, (p.share - s.mean) / s.sd AS z
FROM per p JOIN stats s ON p.store = s.store
WHERE s.sd > 0 AND (p.share - s.mean) / s.sd > 3
""")

MISSING_DIMENSION_KEYS_SQL = _with("""
SELECT 'store' AS kind, store AS code, count(*) AS movements, CAST(sum(net) AS DECIMAL(18, 2)) AS net,
  CAST(sum(points_accrued) AS DECIMAL(18, 3)) AS points_accrued
FROM movements WHERE store IS NULL OR store NOT IN (SELECT rtrim(store, ' ') FROM dim_store) GROUP BY store
UNION ALL
SELECT 'material', material, count(*), CAST(sum(net) AS DECIMAL(18, 2)), CAST(sum(points_accrued) AS DECIMAL(18, 3))
FROM movements WHERE material IS NULL OR material NOT IN (SELECT rtrim(material, ' ') FROM dim_material) GROUP BY material
""")

STORE_DAY_POINTS_SUMMARY_SQL = _with("""
SELECT day, store,
  CAST(coalesce(sum(points_accrued) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 3)) AS points_accrued,
  CAST(coalesce(sum(points_redeemed) FILTER (WHERE movement_type = '0'), 0) AS BIGINT) AS points_redeemed,
  CAST(coalesce(sum(discount_gross) FILTER (WHERE movement_type = '0'), 0) AS DECIMAL(18, 2)) AS discount_gross,
  CAST(coalesce(sum(discount_net) FILTER (WHERE movement_type = '0'), 0) AS DECIMAL(18, 3)) AS discount_net,
  CAST(coalesce(sum(identified_net) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 2)) AS identified_net,
  CAST(coalesce(sum(net) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 2)) AS net,
  count(DISTINCT ticket) FILTER (WHERE movement_type = '1') AS tickets,
  count(DISTINCT customer) FILTER (WHERE movement_type = '1') AS customers
FROM movements GROUP BY day, store
""")

CUSTOMER_POINTS_BALANCE_SQL = _with("""
SELECT customer, accrued AS points_accrued, redeemed AS points_redeemed,
  CAST(accrued - redeemed AS DECIMAL(18, 3)) AS balance, tickets, first_day, last_day
FROM (
  SELECT customer,
    CAST(coalesce(sum(points_accrued) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 3)) AS accrued,
    CAST(coalesce(sum(points_redeemed) FILTER (WHERE movement_type = '0'), 0) AS BIGINT) AS redeemed,
    count(DISTINCT ticket) AS tickets, min(day) AS first_day, max(day) AS last_day
  FROM movements WHERE customer IS NOT NULL GROUP BY customer
)
""")

POINTS_LIABILITY_BY_MONTH_SQL = _with(f"""
SELECT chain, month, accrued AS points_accrued, redeemed AS points_redeemed,
  CAST(accrued - redeemed AS DECIMAL(18, 3)) AS net_points,
  CAST({_hround('CAST((accrued - redeemed) * 1000 AS HUGEINT) * 2625', '1000000')} * 0.01 AS DECIMAL(18, 2)) AS liability_change
FROM (
  SELECT chain, month,
    CAST(coalesce(sum(points_accrued) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 3)) AS accrued,
    CAST(coalesce(sum(points_redeemed) FILTER (WHERE movement_type = '0'), 0) AS BIGINT) AS redeemed
  FROM movements GROUP BY chain, month
)
""")

MOVEMENT_ROLLUP_SQL = _with("""
SELECT CASE grouping_id(month, store, movement_type) WHEN 0 THEN 'month_store_type' WHEN 2 THEN 'month_type'
            WHEN 6 THEN 'type' ELSE 'all' END AS level,
  month, store, movement_type, count(*) AS rows, CAST(sum(net) AS DECIMAL(18, 2)) AS net,
  CAST(sum(points_accrued) AS DECIMAL(18, 3)) AS points_accrued, CAST(sum(points_redeemed) AS BIGINT) AS points_redeemed,
  CAST(sum(discount_net) AS DECIMAL(18, 3)) AS discount_net
FROM movements
GROUP BY GROUPING SETS ((month, store, movement_type), (month, movement_type), (movement_type), ())
""")

TOP_CUSTOMERS_BY_POINTS_SQL = _with("""
SELECT store, CAST(rn AS INTEGER) AS rank, customer, points_accrued FROM (
  SELECT store, customer, points_accrued,
    row_number() OVER (PARTITION BY store ORDER BY points_accrued DESC, customer) AS rn
  FROM (SELECT store, customer, CAST(sum(points_accrued) AS DECIMAL(18, 3)) AS points_accrued
        FROM accrual WHERE customer IS NOT NULL GROUP BY store, customer)
) WHERE rn <= 10
""")

TOP_REDEEMED_MATERIALS_SQL = _with("""
SELECT t.month, CAST(t.rn AS INTEGER) AS rank, t.material, m.material_name, t.points_redeemed, t.discount_net, t.lines
FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY points_redeemed DESC NULLS LAST, material) AS rn
  FROM (SELECT month, material, CAST(sum(points_redeemed) AS BIGINT) AS points_redeemed,
          CAST(sum(discount_net) AS DECIMAL(18, 3)) AS discount_net, count(*) AS lines
        FROM redemption GROUP BY month, material)
) t
LEFT JOIN (SELECT rtrim(material, ' ') AS material, trim(material_name, ' ') AS material_name FROM material_master) m
  ON t.material = m.material
WHERE t.rn <= 20
""")

EXCLUDED_STORE_ACCRUAL_SQL = _with("""
SELECT day, store, CAST(sum(points_accrued) AS DECIMAL(18, 3)) AS points_accrued,
  CAST(sum(net) AS DECIMAL(18, 2)) AS net, CAST(sum(identified_net) AS DECIMAL(18, 2)) AS identified_net,
  count(*) AS lines
FROM accrual WHERE store IN ('X082', 'HCHO', 'MRFL', 'PZNT', 'S004') GROUP BY day, store
""")

REDEMPTION_RATE_BY_STORE_SQL = _with("""
WITH tickets AS (
  SELECT month, store, ticket, coalesce(bool_or(customer_type = 1), FALSE) AS identified FROM accrual GROUP BY month, store, ticket
),
red AS (SELECT DISTINCT month, store, ticket FROM redemption),
rates AS (
  SELECT i.month, i.store, count(*) FILTER (WHERE identified) AS identified_tickets,
    count(r.ticket) FILTER (WHERE identified) AS redeeming_tickets
  FROM tickets i LEFT JOIN red r ON i.month = r.month AND i.store = r.store AND i.ticket = r.ticket
  GROUP BY i.month, i.store
),
pts AS (SELECT month, store, coalesce(sum(points_redeemed), 0) AS points_redeemed FROM redemption GROUP BY month, store)
SELECT coalesce(a.month, p.month) AS month, coalesce(a.store, p.store) AS store,
  CAST(coalesce(a.identified_tickets, 0) AS BIGINT) AS identified_tickets,
  CAST(coalesce(a.redeeming_tickets, 0) AS BIGINT) AS redeeming_tickets,
  CASE WHEN coalesce(a.identified_tickets, 0) = 0 THEN NULL
       ELSE CAST(a.redeeming_tickets AS DOUBLE) / a.identified_tickets END AS rate,
  CAST(coalesce(p.points_redeemed, 0) AS BIGINT) AS points_redeemed
FROM rates a FULL OUTER JOIN pts p ON a.month = p.month AND a.store = p.store
""")

LATE_FEED_ROWS_SQL = """
SELECT feed, day, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at >= start_ts + INTERVAL 30 HOUR) AS late_rows,
  max(CAST(trunc((epoch(loaded_at) - epoch(start_ts)) / 3600) AS BIGINT)) AS max_delay_hours
FROM (
  SELECT 'pos' AS feed, day, loaded_at, strptime(CAST(day AS VARCHAR), '%Y%m%d') AS start_ts FROM pos_lines
  UNION ALL
  SELECT 'sales', day, loaded_at, strptime(CAST(day AS VARCHAR), '%Y%m%d') FROM sales_lines
)
GROUP BY feed, day
"""

_POS_COLUMNS = ("day, pos_store, sale_time, register, ticket_no, cashier, material, promo, pos_ticket_id, "
                "gross, quantity, discount, pos_points_earned, points_redeemed, promo_units, loaded_at")
_SALES_COLUMNS = ("day, chain, store, customer_type, customer, card, ticket, material, promo, gross, net, "
                  "margin, quantity, discount, ticket_total, loaded_at")

DUPLICATE_FEED_ROWS_SQL = f"""
SELECT feed, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (
  SELECT 'pos' AS feed, day, count(*) AS n FROM pos_lines GROUP BY {_POS_COLUMNS}
  UNION ALL
  SELECT 'sales' AS feed, day, count(*) AS n FROM sales_lines GROUP BY {_SALES_COLUMNS}
)
GROUP BY feed, day
"""

_POS_REJECT = """
  try_strptime(lpad(CAST(day AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL OR day < 10000101
  OR register IS NULL OR ticket_no IS NULL OR sale_time IS NULL
  OR NOT regexp_matches(sale_time, '^[0-9]{2}:[0-9]{2}')
  OR material IS NULL OR rtrim(material, ' ') = ''
"""

POS_FEED_INGEST_SQL = f"""
SELECT day, rtrim(pos_store, ' ') AS pos_store, sale_time, rtrim(register, ' ') AS register,
  rtrim(ticket_no, ' ') AS ticket_no, rtrim(cashier, ' ') AS cashier, rtrim(material, ' ') AS material,
  promo, pos_ticket_id, gross, quantity, discount, pos_points_earned, points_redeemed, promo_units, loaded_at
FROM pos_lines WHERE NOT coalesce({_POS_REJECT}, true)
"""

_SALES_REJECT = """
  ticket IS NULL OR rtrim(ticket, ' ') = '' OR material IS NULL OR rtrim(material, ' ') = ''
  OR TRY_CAST(substr(rtrim(ticket, ' '), 6, 8) AS INTEGER) IS DISTINCT FROM day
  OR (customer_type = 1 AND customer IS NULL)
  OR gross IS NULL OR net IS NULL OR ticket_total IS NULL
"""

SALES_FEED_INGEST_SQL = f"""
SELECT day, rtrim(chain, ' ') AS chain, rtrim(store, ' ') AS store, customer_type,
  rtrim(customer, ' ') AS customer, rtrim(card, ' ') AS card, rtrim(ticket, ' ') AS ticket,
  rtrim(material, ' ') AS material, promo, gross, net, margin, quantity, discount, ticket_total, loaded_at
FROM sales_lines WHERE NOT coalesce({_SALES_REJECT}, true)
"""

POINTS_BALANCE_HISTORY_SQL = _with("""
SELECT customer, day, points_accrued, points_redeemed,
  CAST(sum(points_accrued - points_redeemed) OVER (PARTITION BY customer ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 3)) AS balance
FROM (
  SELECT customer, day,
    CAST(coalesce(sum(points_accrued) FILTER (WHERE movement_type = '1'), 0) AS DECIMAL(18, 3)) AS points_accrued,
    CAST(coalesce(sum(points_redeemed) FILTER (WHERE movement_type = '0'), 0) AS BIGINT) AS points_redeemed
  FROM movements WHERE customer IS NOT NULL GROUP BY customer, day
)
""")


def run_ctes_for(chain_name: str) -> str:
    """The run's CTEs for another chain: its name, sales chain code and ledger chain."""
    code, ledger = ("01", 1) if chain_name == "ALPHA" else ("02", 2)
    return (
        RUN_CTES.replace("'ALPHA'", f"'{chain_name}'")
        .replace("'01'", f"'{code}'")
        .replace("ledger_chain = 1", f"ledger_chain = {ledger}")
    )


# Both chains published over every calendar day; the reload leaves one copy of each slice.
DAY_SLICE_RELOAD_SQL = f"""
WITH alpha AS (WITH {run_ctes_for("ALPHA")} SELECT chain, day, movement_type FROM movements),
beta AS (WITH {run_ctes_for("BETA")} SELECT chain, day, movement_type FROM movements)
SELECT chain, day, movement_type, count(*) AS rows
FROM (SELECT * FROM alpha UNION ALL SELECT * FROM beta)
GROUP BY chain, day, movement_type
"""

POINTS_LIABILITY_AGEING_SQL = _with("""
SELECT day, CAST(sum(credit) AS DECIMAL(18, 3)) AS points_earned, CAST(sum(used) AS DECIMAL(18, 3)) AS points_used,
  CAST(sum(credit - used) AS DECIMAL(18, 3)) AS points_open, count(*) FILTER (WHERE credit > used) AS open_customers,
  CAST(round(CAST(sum(credit - used) AS DECIMAL(18, 3)) * CAST(0.02625 AS DECIMAL(6, 5)), 2) AS DECIMAL(18, 2)) AS open_value
FROM (
  SELECT day, credit, least(credit, greatest(0, total_use - (running - credit))) AS used
  FROM (
    SELECT day, greatest(accrued, 0) AS credit, sum(greatest(accrued, 0)) OVER (PARTITION BY customer ORDER BY day) AS running,
      sum(greatest(-accrued, 0) + redeemed) OVER (PARTITION BY customer) AS total_use
    FROM (
      SELECT customer, day, coalesce(sum(points_accrued) FILTER (WHERE movement_type = '1'), 0) AS accrued,
        coalesce(sum(points_redeemed) FILTER (WHERE movement_type = '0'), 0) AS redeemed
      FROM movements WHERE customer IS NOT NULL GROUP BY customer, day
    )
  ) WHERE credit > 0
) GROUP BY day
""")

CUSTOMER_VALUE_SEGMENTS_SQL = """
WITH customers AS (
  SELECT rtrim(customer, ' ') AS customer, max(day) AS last_day, count(DISTINCT rtrim(ticket, ' ')) AS tickets, CAST(sum(net) AS DECIMAL(18, 2)) AS net
  FROM sales_lines
  WHERE rtrim(chain, ' ') = '01' AND customer_type = 1 AND customer IS NOT NULL AND day IN (SELECT day FROM day_calendar)
  GROUP BY 1
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY tickets) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM customers
"""

CARD_USE_CONFLICTS_SQL = """
WITH uses AS (
  SELECT DISTINCT card, ticket, store, day, minute FROM (
    SELECT rtrim(card, ' ') AS card, rtrim(ticket, ' ') AS ticket, split_part(rtrim(ticket, ' '), '-', 1) AS store,
      CAST(split_part(ticket, '-', 2) AS INTEGER) AS day,
      CAST(substr(split_part(ticket, '-', 5), 1, 2) AS INTEGER) * 60 + CAST(substr(split_part(ticket, '-', 5), 3, 2) AS INTEGER) AS minute
    FROM sales_lines
    WHERE card IS NOT NULL AND regexp_full_match(rtrim(ticket, ' '), '[^-]*-[0-9]{8}-[^-]*-[^-]*-([01][0-9]|2[0-3])[0-5][0-9]')
      AND try_strptime(split_part(ticket, '-', 2), '%Y%m%d') IS NOT NULL
  )
),
marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM uses o WHERE o.card = u.card AND o.day = u.day AND o.store <> u.store AND abs(o.minute - u.minute) <= 30
  ) AS conflicts
  FROM uses u
)
SELECT card, day, count(*) AS uses, count(DISTINCT store) AS stores, count(*) FILTER (WHERE conflicts) AS conflicting_uses
FROM marked GROUP BY card, day HAVING count(*) FILTER (WHERE conflicts) > 0
"""

MATERIALS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT rtrim(ticket, ' ') AS ticket, rtrim(material, ' ') AS material FROM sales_lines
  WHERE rtrim(chain, ' ') = '01' AND quantity > 0 AND day IN (SELECT day FROM day_calendar)
),
whole AS (SELECT count(DISTINCT ticket) AS n FROM lines),
held AS (SELECT material, count(*) AS tickets FROM lines GROUP BY material),
pairs AS (
  SELECT a.material AS material_a, b.material AS material_b, count(*) AS tickets
  FROM lines a JOIN lines b ON a.ticket = b.ticket AND a.material < b.material GROUP BY 1, 2
)
SELECT material_a, material_b, p.tickets, p.tickets / n AS support, p.tickets / a.tickets AS confidence_ab, p.tickets / b.tickets AS confidence_ba,
  (p.tickets / n) / ((a.tickets / n) * (b.tickets / n)) AS lift
FROM pairs p JOIN held a ON a.material = material_a JOIN held b ON b.material = material_b, whole
WHERE p.tickets * 1000 >= n
"""

POS_FEED_GAPS_SQL = _with("""
SELECT coalesce(p.day, s.day) AS day, coalesce(p.store, s.store) AS store, coalesce(p.register, s.register) AS register,
  coalesce(len(p.numbers), 0) AS pos_tickets, coalesce(len(s.numbers), 0) AS sales_tickets, list_min(p.numbers) AS first_no, list_max(p.numbers) AS last_no,
  coalesce(list_max(p.numbers) - list_min(p.numbers) + 1 - len(p.numbers), 0) AS skipped,
  len(list_filter(coalesce(s.numbers, []), lambda x: x > list_min(p.numbers) AND x < list_max(p.numbers) AND NOT list_contains(p.numbers, x))) AS skipped_sold,
  len(list_filter(coalesce(s.numbers, []), lambda x: NOT coalesce(list_contains(p.numbers, x), false))) AS missing_in_pos
FROM (
  SELECT day, store, register, list(DISTINCT CAST(ticket_no AS BIGINT)) AS numbers FROM keyed
  WHERE register IS NOT NULL AND regexp_full_match(ticket_no, '[0-9]{1,18}') GROUP BY ALL
) p FULL JOIN (
  SELECT CAST(part[2] AS INTEGER) AS day, part[1] AS store, part[3] AS register, list(DISTINCT CAST(part[4] AS BIGINT)) AS numbers
  FROM (SELECT string_split(rtrim(ticket, ' '), '-') AS part FROM sales_lines WHERE rtrim(chain, ' ') = '01')
  WHERE len(part) = 5 AND regexp_full_match(part[2], '[0-9]{8}') AND regexp_full_match(part[4], '[0-9]{1,18}')
    AND part[1] IN (SELECT store FROM stores) AND TRY_CAST(part[2] AS INTEGER) IN (SELECT day FROM days)
  GROUP BY ALL
) s ON p.day = s.day AND p.store = s.store AND p.register = s.register
WHERE skipped > 0 OR missing_in_pos > 0
""")

_NATURAL = f"({_cents('ticket_total')} // 750)"

ACCRUAL_SHORTFALL_SQL = _with(f"""
SELECT day, store, CAST(earnable AS BIGINT) AS natural_points, CAST(coalesce(published, 0) AS DECIMAL(18, 3)) AS points_published,
  CAST(CAST(lost AS DECIMAL(18, 0)) / 1000 AS DECIMAL(18, 3)) AS points_not_eligible,
  CAST(earnable - coalesce(published, 0) - CAST(CAST(lost AS DECIMAL(18, 0)) / 1000 AS DECIMAL(18, 3)) AS DECIMAL(18, 3)) AS other_difference
FROM (
  SELECT day, store, coalesce(sum(lost), 0) AS lost FROM (
    SELECT l.day, rtrim(l.store, ' ') AS store, CASE WHEN e.day IS NULL AND ticket_total <> 0
      THEN {_hround(f"({_NATURAL} * {_cents('gross')} * 1000)", _cents("ticket_total"))} ELSE 0 END AS lost
    FROM sales_lines l LEFT JOIN eligible e ON l.day = e.day AND rtrim(l.material, ' ') = e.material
    WHERE rtrim(chain, ' ') = '01' AND customer_type = 1 AND l.day IN (SELECT day FROM days)
  ) GROUP BY day, store
) JOIN (
  SELECT day, store, sum(points) AS earnable FROM (
    SELECT DISTINCT day, rtrim(store, ' ') AS store, rtrim(ticket, ' ') AS ticket, ticket_total, {_NATURAL} AS points FROM sales_lines
    WHERE rtrim(chain, ' ') = '01' AND customer_type = 1 AND day IN (SELECT day FROM days)
  ) GROUP BY day, store
) USING (day, store) LEFT JOIN (
  SELECT day, store, sum(points_accrued) AS published FROM accrual WHERE customer_type = 1 GROUP BY day, store
) USING (day, store)
""")

REFUND_PURCHASE_MATCH_SQL = f"""
WITH items AS (
  SELECT rtrim(customer, ' ') AS customer, rtrim(ticket, ' ') AS ticket, rtrim(material, ' ') AS material, sum(quantity) AS quantity,
    sum(CASE WHEN ticket_total = 0 THEN 0 ELSE {_hround(f"({_NATURAL} * {_cents('gross')} * 1000)", _cents("ticket_total"))} END) AS points
  FROM sales_lines WHERE customer_type = 1 AND customer IS NOT NULL GROUP BY 1, 2, 3
),
timed AS (
  SELECT *, try_strptime(split_part(ticket, '-', 2) || split_part(ticket, '-', 5), '%Y%m%d%H%M') AS minute FROM items
  WHERE regexp_full_match(ticket, '[^-]*-[0-9]{{8}}-[^-]*-[^-]*-[0-9]{{4}}')
),
matched AS (
  SELECT r.*, p.ticket AS purchase_ticket, p.points AS purchase_points, p.quantity AS bought,
    row_number() OVER (PARTITION BY r.customer, r.ticket, r.material ORDER BY p.minute DESC NULLS LAST, p.ticket DESC) AS nth
  FROM timed r LEFT JOIN timed p ON p.customer = r.customer AND p.material = r.material AND p.quantity > 0 AND p.minute < r.minute
  WHERE r.quantity < 0 AND r.minute IS NOT NULL
)
SELECT customer, ticket, material, CAST(quantity AS DECIMAL(18, 3)) AS quantity, CAST(CAST(points AS DECIMAL(18, 0)) / 1000 AS DECIMAL(18, 3)) AS points,
  purchase_ticket, CAST(CAST(purchase_points AS DECIMAL(18, 0)) / 1000 AS DECIMAL(18, 3)) AS purchase_points,
  CAST(bought + sum(quantity) OVER (PARTITION BY customer, material, purchase_ticket) AS DECIMAL(18, 3)) AS quantity_left
FROM matched WHERE nth = 1
"""


def _on_accepted_rows(chain_name: str) -> str:
    return run_ctes_for(chain_name).replace("FROM pos_lines", "FROM accepted_pos").replace("FROM sales_lines", "FROM accepted_sales")


# The fact rows of both chains, computed from the rows that pass validation.
NIGHTLY_LOAD_ALL_CHAINS_SQL = f"""
WITH accepted_pos AS ({POS_FEED_INGEST_SQL}), accepted_sales AS ({SALES_FEED_INGEST_SQL}),
alpha AS (WITH {_on_accepted_rows("ALPHA")} SELECT '01' AS chain, * FROM fact),
beta AS (WITH {_on_accepted_rows("BETA")} SELECT '02' AS chain, * FROM fact)
SELECT * FROM alpha UNION ALL SELECT * FROM beta
"""
