"""Reference-data QC: price configuration, identifiers and attribute hygiene of index members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexguard import config
from indexguard.functions.predicates import strict_match, valid_after, valid_on, valid_through
from indexguard.operators.attributes import Attr, attribute_sets, entity_key, explode_sets, lookup_wide, versions
from indexguard.operators.ordering import duplicate_keys
from indexguard.operators.universe import index_members, snapshots_on

# Attributes of the member identifier check, in output order.
MEMBER_SECURITY_ATTRS = [
    Attr("Country", "country"),
    Attr("ISIN", "isin"),
    Attr("Name", "name"),
    Attr("MSName", "ms_name"),
    Attr("RBICSEconomyId", "rbics_id", "int_value", config.SECTOR_PROVIDER),
    Attr("RBICSEconomyName", "rbics_name", provider=config.SECTOR_PROVIDER),
]
MEMBER_LISTING_ATTRS = [
    Attr("StockExchangeId", "stock_exchange_id", "stock_exchange_id"),
    Attr("Currency", "currency", "currency"),
    Attr("RIC", "ric"),
    Attr("ResearchSymbol", "research_symbol"),
    Attr("BloombergTicker", "bloomberg_ticker", provider=config.BLOOMBERG_PROVIDER),
    Attr("ExchangeTicker", "exchange_ticker"),
    Attr("Sedol", "sedol"),
]
EXCHANGE_ATTRS = [Attr("MIC", "mic")]
# Shown but not required.
OPTIONAL_MEMBER_COLUMNS = ("research_symbol",)

FIXING_ISSUER_ATTRS = [
    Attr("MSCompanyId", "ms_company_id"),
    Attr("MSCountryOfClassification", "ms_country_of_classification"),
    Attr("MSCountryOfDomicile", "ms_country_of_domicile"),
    Attr("MSMarketSegment", "ms_market_segment"),
    Attr("MSRegion", "ms_region"),
]
FIXING_SECURITY_ATTRS = [Attr("MSName", "ms_name"), Attr("GICSLevel4Code", "gics_level4_code")]
FIXING_LISTING_ATTRS = [
    Attr("MSShareClassId", "ms_share_class_id"),
    Attr("StockExchangeId", "stock_exchange_id", "stock_exchange_id"),
    Attr("Currency", "currency", "currency"),
    Attr("RIC", "ric"),
    Attr("BloombergTicker", "bloomberg_ticker", provider=config.BLOOMBERG_PROVIDER),
    Attr("ExchangeTicker", "exchange_ticker"),
    Attr("Sedol", "sedol"),
]

SNAPSHOT_WIDE_ATTRS = [
    Attr("ISIN", "isin"),
    Attr("Name", "name"),
    Attr("Country", "country"),
    Attr("MSName", "ms_name"),
    Attr("RBICSEconomyId", "rbics_economy_id", "int_value"),
    Attr("RBICSEconomyName", "rbics_economy_name"),
    Attr("GICSLevel4Code", "gics_level4_code"),
]


def _any_null(columns) -> F.Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def common_stock_listings(instruments: DataFrame) -> DataFrame:
    return instruments.where(F.col("security_type") == "Common Stock")


def realtime_enabled_variations(chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Variations with an ``IsEnabledForRealtime`` version that is true on the run date."""
    return (
        versions(chars, "variation", ["IsEnabledForRealtime"])
        .where(valid_on(as_of) & (F.col("bool_value") == F.lit(True)))
        .select(F.col("index_variation_id").alias("variation_id"))
    )


def missing_realtime_config(
    calc: DataFrame, timespans: DataFrame, chars: DataFrame, price_configs: DataFrame, as_of: dt.date
) -> DataFrame:
    """Members of real-time enabled indexes on the run date without a ``REALTIME`` price
    configuration, returned as the configuration rows to add."""
    opens = snapshots_on(timespans, as_of, ["Open"]).select("timespan_id")
    realtime = price_configs.where(F.col("price_type") == "REALTIME").select("config_id", "listing_id")
    rows = (
        calc.where((F.col("name") == "Open") & (F.col("the_date") == F.lit(as_of)))
        .join(opens, "timespan_id", "left_semi")
        .join(realtime_enabled_variations(chars, as_of), "variation_id", "left_semi")
        .join(realtime, ["config_id", "listing_id"], "left_anti")
    )
    pqid = F.when(F.col("stock_exchange_id").isin(list(config.REALTIME_PROVIDER_38_EXCHANGES)), 38).otherwise(6)
    override = F.when(F.col("currency").isin(list(config.REALTIME_OVERRIDE_CURRENCIES)), F.col("currency"))
    return rows.select(
        "config_id",
        pqid.cast("int").alias("pqid"),
        F.lit("REALTIME").alias("price_type"),
        "listing_id",
        override.alias("override"),
        F.lit(1).alias("flag"),
    ).distinct()


def _unexpired_listing_values(chars: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    ric = (
        versions(chars, "listing", ["RIC"]).where(valid_after(as_of)).select("listing_id", F.col("string_value").alias("ric"))
    )
    trading = (
        versions(chars, "listing", ["TradingStatus"])
        .where(valid_after(as_of) & (F.col("int_value") != 0))
        .select("listing_id", F.col("int_value").alias("trading_status"))
    )
    return ric, trading


def missing_realtime_symbol(
    calc: DataFrame, timespans: DataFrame, price_configs: DataFrame, chars: DataFrame, as_of: dt.date
) -> DataFrame:
    """Real-time configured members on the run date with no unexpired symbol at their
    real-time provider; RIC and a non-zero trading status are shown for context."""
    opens = snapshots_on(timespans, as_of, ["Open"]).select("timespan_id")
    realtime = price_configs.where(
        (F.col("price_type") == "REALTIME") & F.col("provider_query_id").isin(list(config.REALTIME_PROVIDERS))
    ).select("config_id", "listing_id", "provider_query_id")
    symbols = versions(chars, "provider_symbol").where(valid_after(as_of)).select("listing_id", "provider_query_id")
    pairs = (
        calc.join(opens, "timespan_id", "left_semi")
        .select("security_id", "listing_id", "config_id")
        .join(realtime, ["config_id", "listing_id"])
        .select("security_id", "listing_id", "provider_query_id")
        .distinct()
        .join(symbols, ["listing_id", "provider_query_id"], "left_anti")
    )
    ric, trading = _unexpired_listing_values(chars, as_of)
    return (
        pairs.join(ric, "listing_id", "left")
        .join(trading, "listing_id", "left")
        .select("security_id", "listing_id", "provider_query_id", "ric", "trading_status")
        .distinct()
    )


def current_listing_attributes(instruments: DataFrame, chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Every listing with its unexpired RIC and non-zero trading status, kept when absent."""
    ric, trading = _unexpired_listing_values(chars, as_of)
    return (
        instruments.select("listing_id", "security_id")
        .join(ric, "listing_id", "left")
        .join(trading, "listing_id", "left")
        .select("listing_id", "security_id", "ric", "trading_status")
    )


def missing_currency_override(chars: DataFrame, price_configs: DataFrame, as_of: dt.date, price_type: str) -> DataFrame:
    """Minor-currency listings whose ``price_type`` configuration has no currency override."""
    currency = (
        versions(chars, "listing", ["Currency"])
        .where(F.col("currency").isin(list(config.MINOR_CURRENCIES)) & valid_through(as_of))
        .select("listing_id", "currency", "valid_from", "valid_to")
    )
    configs = price_configs.where(
        (F.col("price_type") == price_type) & F.col("listing_currency_override").isNull()
    ).select("listing_id", "config_id", "price_type", "provider_query_id")
    return currency.join(configs, "listing_id").select(
        "listing_id", "currency", "valid_from", "valid_to", "config_id", "price_type", "provider_query_id"
    )


def _common_stock_member_listings(
    timespans: DataFrame, members: DataFrame, instruments: DataFrame, as_of: dt.date,
    client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    universe = index_members(
        timespans, members, as_of, config.SNAPSHOT_TYPES, client_id, nonzero=False, same_config=True
    ).select("listing_id")
    return (
        universe.join(common_stock_listings(instruments).select("listing_id", "security_id"), "listing_id")
        .select("security_id", "listing_id")
        .distinct()
    )


def member_identifier_rows(
    timespans: DataFrame, members: DataFrame, instruments: DataFrame, chars: DataFrame, as_of: dt.date,
    client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    """Common-stock members of a client's snapshots on the run date with every identifier
    looked up as of that date, one row per combination of versions."""
    base = _common_stock_member_listings(timespans, members, instruments, as_of, client_id)
    wide = lookup_wide(base, chars, "security", as_of, MEMBER_SECURITY_ATTRS, keys=base)
    wide = lookup_wide(wide, chars, "listing", as_of, MEMBER_LISTING_ATTRS, keys=base)
    wide = lookup_wide(wide, chars, "exchange", as_of, EXCHANGE_ATTRS)
    cols = ["security_id", "listing_id"] + [a.out for a in MEMBER_SECURITY_ATTRS + MEMBER_LISTING_ATTRS + EXCHANGE_ATTRS]
    return wide.select(*cols)


def incomplete_member_identifiers(
    timespans: DataFrame, members: DataFrame, instruments: DataFrame, chars: DataFrame, as_of: dt.date,
    client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    """Members missing any required identifier (a blank Sedol counts as missing)."""
    rows = member_identifier_rows(timespans, members, instruments, chars, as_of, client_id)
    required = [c for c in rows.columns[2:] if c not in OPTIONAL_MEMBER_COLUMNS]
    # Rows are already distinct: distinct (security, listing) pairs times distinct value sets.
    return rows.where(_any_null(required) | (F.col("sedol") == ""))


def identifier_coverage(
    timespans: DataFrame, members: DataFrame, instruments: DataFrame, chars: DataFrame, as_of: dt.date,
    client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    """Per identifier, the share of the member listings that carry a value on the run date.

    Overlapping versions stay sets, which are only asked for a value; only a listing's exchanges are
    spread over rows, to look up their codes."""
    base = _common_stock_member_listings(timespans, members, instruments, as_of, client_id)
    sets = base
    for kind, looked_up in (("security", MEMBER_SECURITY_ATTRS), ("listing", MEMBER_LISTING_ATTRS)):
        sets = sets.join(attribute_sets(chars, kind, as_of, looked_up, keys=base), f"{kind}_id", "left")
    codes = attribute_sets(chars, "exchange", as_of, EXCHANGE_ATTRS)
    rows = explode_sets(sets, ["stock_exchange_id"]).join(codes, "stock_exchange_id", "left")
    attrs = [a.out for a in MEMBER_SECURITY_ATTRS + MEMBER_LISTING_ATTRS + EXCHANGE_ATTRS]

    def filled(found: F.Column) -> F.Column:
        return found.getField("v").isNotNull() & (found.getField("v") != "")

    def present(c: str) -> F.Column:
        if c == "stock_exchange_id":
            ok = F.col(c).isNotNull()
        else:
            ok = F.exists(c, filled if c == "sedol" else lambda found: found.getField("v").isNotNull())
        return F.max(F.coalesce(ok, F.lit(False)).cast("int"))

    per_listing = rows.groupBy("listing_id").agg(*[present(c).alias(c) for c in attrs])
    totals = per_listing.agg(
        F.count("*").alias("n_members"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in attrs]
    )
    long = totals.unpivot("n_members", attrs, "attribute", "n_with_value")
    return long.select(
        "attribute",
        "n_members",
        "n_with_value",
        F.when(F.col("n_members") > 0, F.col("n_with_value") / F.col("n_members")).alias("coverage"),
    )


def incomplete_fixing_identifiers(
    fixing: DataFrame, timespans: DataFrame, instruments: DataFrame, chars: DataFrame, as_of: dt.date,
    since: dt.date = config.FIXING_SINCE,
    clients=config.FIXING_CLIENTS,
    excluded_variations=config.FIXING_EXCLUDED_VARIATIONS,
    excluded_exchanges=config.FIXING_EXCLUDED_EXCHANGES,
    keep_null_exchange: bool = True,
) -> DataFrame:
    """Common stocks fixed in recent rebalances of the selected clients that miss any
    required identifier, looked up as of the run date. Each issuer on the security's listings
    counts. A listing with no exchange is reported unless ``keep_null_exchange`` is false."""
    owners = (
        timespans.where(F.col("client_id").isin(list(clients)) & F.col("variation_id").isNotNull())
        .select("variation_id", "client_id")
        .distinct()
    )
    rows = (
        fixing.where((F.col("fixing_date") >= F.lit(since)) & ~F.col("variation_id").isin(list(excluded_variations)))
        .join(owners, "variation_id")
        .join(common_stock_listings(instruments).select("security_id", "issuer_id").distinct(), "security_id")
        .select("client_id", "variation_id", "fixing_date", "security_id", "listing_id", "issuer_id")
        .distinct()
    )
    wide = lookup_wide(rows, chars, "issuer", as_of, FIXING_ISSUER_ATTRS, keys=rows)
    wide = lookup_wide(wide, chars, "security", as_of, FIXING_SECURITY_ATTRS, keys=rows)
    wide = lookup_wide(wide, chars, "listing", as_of, FIXING_LISTING_ATTRS, keys=rows)
    excluded = F.col("stock_exchange_id").isin(list(excluded_exchanges))
    keep = ~F.coalesce(excluded, F.lit(False)) if keep_null_exchange else ~excluded
    values = [a.out for a in FIXING_ISSUER_ATTRS + FIXING_SECURITY_ATTRS + FIXING_LISTING_ATTRS]
    # Two issuers of a security can have the same values.
    return wide.where(keep & _any_null(values)).select(
        "client_id", "variation_id", "fixing_date", "security_id", "listing_id", *values
    ).distinct()


def _weighted_common_stock_members(timespans, members, instruments, as_of, types, client_id=None):
    universe = index_members(timespans, members, as_of, types, client_id, nonzero=True)
    return (
        universe.join(common_stock_listings(instruments).select("listing_id"), "listing_id", "left_semi")
        .select("security_id", "listing_id")
        .distinct()
    )


def ric_mismatches(
    timespans: DataFrame, members: DataFrame, instruments: DataFrame, chars: DataFrame, as_of: dt.date,
    provider: int = config.RIC_SYMBOL_PROVIDER,
) -> DataFrame:
    """Weighted common-stock Open members whose listing RIC differs from the provider symbol.
    Lookups are inner: a member lacking a value is not reported, a present NULL is."""
    base = _weighted_common_stock_members(timespans, members, instruments, as_of, ["Open"])
    isin = versions(chars, "security", ["ISIN"]).where(valid_on(as_of)).select(
        "security_id", F.col("string_value").alias("isin")
    )
    ric = versions(chars, "listing", ["RIC"]).where(valid_on(as_of)).select(
        "listing_id", F.col("string_value").alias("ric"), "provider_query_id", F.col("valid_from").alias("ric_valid_from")
    )
    symbol = (
        versions(chars, "provider_symbol")
        .where(valid_on(as_of) & (F.col("provider_query_id") == provider))
        .select("listing_id", F.col("string_value").alias("pqid_56"), F.col("valid_from").alias("pqid_56_valid_from"))
    )
    rows = base.join(isin, "security_id").join(ric, "listing_id").join(symbol, "listing_id")
    return (
        rows.where(~strict_match(F.col("ric"), F.col("pqid_56")))
        .select(
            "security_id", "isin", "listing_id", "ric", "provider_query_id", "ric_valid_from", "pqid_56",
            "pqid_56_valid_from", F.lit("Check").alias("matching"),
        )
        .distinct()
    )


def name_mismatches(
    timespans: DataFrame, members: DataFrame, calc: DataFrame, instruments: DataFrame, chars: DataFrame,
    as_of: dt.date, client_id: int = config.MAIN_CLIENT_ID, types=config.SNAPSHOT_TYPES,
) -> DataFrame:
    """Weighted common-stock members whose provider-1 ``Name`` and provider-42 ``MSName``
    differ beyond letter case; kept only for snapshots the client calculates that day."""
    calculated = calc.where(F.col("client_id") == client_id).select(
        "timespan_id", F.col("name").alias("type"), F.col("the_date").alias("valid_from")
    )
    snaps = timespans.join(calculated, ["timespan_id", "type", "valid_from"], "left_semi")
    base = _weighted_common_stock_members(snaps, members, instruments, as_of, types)

    def sec_value(name: str, out: str, provider: int | None = None) -> DataFrame:
        rows = versions(chars, "security", [name]).where(valid_on(as_of))
        if provider is not None:
            rows = rows.where(F.col("provider_query_id") == provider)
        return rows.select("security_id", F.col("string_value").alias(out))

    rows = (
        base.select("security_id")
        .join(sec_value("ISIN", "isin"), "security_id")
        .join(sec_value("Name", "name_pqid_1", config.NAME_PROVIDER), "security_id")
        .join(sec_value("MSName", "name_pqid_42", config.MS_NAME_PROVIDER), "security_id")
    )
    return (
        rows.where(~strict_match(F.lower("name_pqid_1"), F.lower("name_pqid_42")))
        .select("security_id", "isin", "name_pqid_1", "name_pqid_42", F.lit("Check").alias("matching"))
        .distinct()
    )


def duplicate_provider_symbols(chars: DataFrame, as_of: dt.date, provider: int = config.BLOOMBERG_PROVIDER) -> DataFrame:
    """Symbols on more than one unexpired row of one provider; rows are counted, not listings."""
    return duplicate_keys(unexpired_symbols(chars, as_of, provider), ["string_value"])


def unexpired_symbols(chars: DataFrame, as_of: dt.date, provider: int = config.BLOOMBERG_PROVIDER) -> DataFrame:
    return versions(chars, "provider_symbol").where((F.col("provider_query_id") == provider) & valid_after(as_of))


def attribute_snapshot_wide(chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Every security's main attributes on the run date in one wide row per combination of
    its distinct values; overlapping versions and NULL values stay visible."""
    sets = attribute_sets(chars, "security", as_of, SNAPSHOT_WIDE_ATTRS, all_names=True)
    return explode_sets(sets, [a.out for a in SNAPSHOT_WIDE_ATTRS]).select(
        "security_id", *[a.out for a in SNAPSHOT_WIDE_ATTRS]
    )


def listing_exchange_mic(instruments: DataFrame, chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Each listing's stock exchange and that exchange's MIC on the run date."""
    base = instruments.select("listing_id").distinct()
    wide = lookup_wide(base, chars, "listing", as_of, [Attr("StockExchangeId", "stock_exchange_id", "stock_exchange_id")])
    wide = lookup_wide(wide, chars, "exchange", as_of, EXCHANGE_ATTRS)
    return wide.select("listing_id", "stock_exchange_id", "mic")


def isin_collisions(chars: DataFrame, as_of: dt.date) -> DataFrame:
    """ISINs held by more than one security on the run date."""
    rows = versions(chars, "security", ["ISIN"]).where(valid_on(as_of) & F.col("string_value").isNotNull())
    return (
        rows.groupBy(F.col("string_value").alias("isin"))
        .agg(F.count_distinct("security_id").alias("n_securities"), F.sort_array(F.collect_set("security_id")).alias("security_ids"))
        .where(F.col("n_securities") > 1)
    )


def attribute_validity_errors(chars: DataFrame) -> DataFrame:
    """Versions whose range is open with NULL or inverted, which as-of lookups skip."""
    problem = F.when(F.col("valid_to").isNull(), "open_null").when(F.col("valid_from") > F.col("valid_to"), "inverted")
    return chars.select(
        "entity_kind",
        entity_key().alias("entity_key"),
        "name",
        "provider_query_id",
        "valid_from",
        "valid_to",
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def attribute_version_overlaps(chars: DataFrame) -> DataFrame:
    """Attributes with versions whose inclusive ranges share a day (NULL end = open).

    Overlapping pairs are counted by a sweep, not by pairing rows: sorted by start, row
    ``i`` overlaps every earlier row except those ending before its start, and any row
    ending before ``i`` starts is necessarily earlier. So the pair count is the sum over
    rows of ``(rank - 1) - ends_before_start``, from running counts over start and end
    events of each group.
    """
    group = ["entity_kind", "entity_key", "name", "provider_query_id"]
    rows = chars.where(
        (F.col("valid_from") <= F.col("valid_to")) | F.col("valid_to").isNull()
    ).select(
        "entity_kind",
        entity_key().alias("entity_key"),
        "name",
        "provider_query_id",
        "valid_from",
        "valid_to",
    )
    # How many versions start and end on each day; an open version never ends.
    starts = rows.select(*group, F.col("valid_from").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = rows.where(F.col("valid_to").isNotNull()).select(
        *group, F.col("valid_to").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")
    )
    days = starts.unionByName(ends).groupBy(*group, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(before), F.lit(0))
    # Those that start on a day overlap all that still run, and one another.
    pairs = F.col("starts") * F.col("running") + F.expr("starts * (starts - 1) div 2")
    per_group = (
        days.withColumn("running", running)
        .groupBy(*group)
        .agg(F.sum("starts").alias("n_versions"), F.sum(pairs).cast("bigint").alias("n_overlap_pairs"))
    )
    return per_group.where(F.col("n_overlap_pairs") > 0)


def ric_changes(chars: DataFrame, earlier: dt.date, as_of: dt.date) -> DataFrame:
    """Listings whose set of RICs valid on the run date differs from the set on ``earlier``."""
    rows = versions(chars, "listing", ["RIC"]).where(
        (valid_on(earlier) | valid_on(as_of)) & F.col("string_value").isNotNull()
    )
    sets = rows.groupBy("listing_id").agg(
        F.sort_array(F.collect_set(F.when(valid_on(earlier), F.col("string_value")))).alias("old_rics"),
        F.sort_array(F.collect_set(F.when(valid_on(as_of), F.col("string_value")))).alias("new_rics"),
    )
    return sets.where(F.col("old_rics") != F.col("new_rics"))


def realtime_variations(chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Variations enabled for real-time calculation on the run date, with their number of
    valid versions and whether one of them says false or NULL."""
    rows = versions(chars, "variation", ["IsEnabledForRealtime"]).where(valid_on(as_of))
    flag = F.col("bool_value")
    return (
        rows.groupBy("index_variation_id")
        .agg(
            F.count("*").alias("n_versions"),
            F.max(F.coalesce(flag, F.lit(False)).cast("int")).alias("_has_true"),
            F.max(F.coalesce(~flag, F.lit(True))).alias("has_false"),
        )
        .where(F.col("_has_true") == 1)
        .select("index_variation_id", "n_versions", "has_false")
    )


def price_config_duplicates(price_configs: DataFrame) -> DataFrame:
    """Price configurations defined more than once for one config, listing and price type."""
    return (
        price_configs.groupBy("config_id", "listing_id", "price_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("provider_query_id").alias("n_providers"),
            F.count_distinct("listing_currency_override").alias("n_overrides"),
        )
        .where(F.col("n_rows") > 1)
    )


_VALID_T = "valid_from <= DATE '2026-08-12' AND valid_to >= DATE '2026-08-12'"

INDEX_MEMBER_UNIVERSE_SQL = """SELECT DISTINCT t.timespan_id, t.variation_id, m.security_id, m.listing_id
FROM index_timespans t JOIN timespan_members m USING (timespan_id)
WHERE t.valid_from = DATE '2026-08-12' AND t.type IN ('Open') AND t.client_id = 3
  AND m.fraction IS NOT NULL AND m.fraction <> 0"""

MISSING_REALTIME_CONFIG_SQL = f"""SELECT DISTINCT c.config_id,
  CASE WHEN c.stock_exchange_id IN (8, 64, 70, 72, 79, 83, 88, 90, 95, 105) THEN 38 ELSE 6 END AS pqid,
  'REALTIME' AS price_type, c.listing_id,
  CASE WHEN c.currency IN ('CNH', 'GBP', 'KWD', 'ILS', 'ZAR') THEN c.currency END AS override, 1 AS flag
FROM calc_securities c
WHERE c.name = 'Open' AND c.the_date = DATE '2026-08-12'
  AND c.timespan_id IN (SELECT timespan_id FROM index_timespans WHERE type = 'Open' AND valid_from = DATE '2026-08-12')
  AND c.variation_id IN (SELECT index_variation_id FROM characteristics WHERE entity_kind = 'variation'
      AND name = 'IsEnabledForRealtime' AND bool_value AND {_VALID_T})
  AND NOT EXISTS (SELECT 1 FROM price_configs p WHERE p.config_id = c.config_id AND p.listing_id = c.listing_id
      AND p.price_type = 'REALTIME')"""

MISSING_REALTIME_SYMBOL_SQL = """SELECT DISTINCT c.security_id, c.listing_id, p.provider_query_id, r.string_value AS ric,
  ts.int_value AS trading_status
FROM calc_securities c
JOIN price_configs p ON p.config_id = c.config_id AND p.listing_id = c.listing_id
  AND p.price_type = 'REALTIME' AND p.provider_query_id IN (6, 38)
LEFT JOIN characteristics r ON r.entity_kind = 'listing' AND r.name = 'RIC' AND r.listing_id = c.listing_id
  AND r.valid_to > DATE '2026-08-12'
LEFT JOIN characteristics ts ON ts.entity_kind = 'listing' AND ts.name = 'TradingStatus' AND ts.listing_id = c.listing_id
  AND ts.int_value <> 0 AND ts.valid_to > DATE '2026-08-12'
WHERE c.timespan_id IN (SELECT timespan_id FROM index_timespans WHERE type = 'Open' AND valid_from = DATE '2026-08-12')
  AND NOT EXISTS (SELECT 1 FROM characteristics s WHERE s.entity_kind = 'provider_symbol' AND s.listing_id = c.listing_id
      AND s.provider_query_id = p.provider_query_id AND s.valid_to > DATE '2026-08-12')"""

CURRENT_LISTING_ATTRIBUTES_SQL = """SELECT i.listing_id, i.security_id, r.string_value AS ric, ts.int_value AS trading_status
FROM instruments i
LEFT JOIN characteristics r ON r.entity_kind = 'listing' AND r.name = 'RIC' AND r.listing_id = i.listing_id
  AND r.valid_to > DATE '2026-08-12'
LEFT JOIN characteristics ts ON ts.entity_kind = 'listing' AND ts.name = 'TradingStatus' AND ts.listing_id = i.listing_id
  AND ts.int_value <> 0 AND ts.valid_to > DATE '2026-08-12'"""

_CURRENCY_OVERRIDE = """SELECT c.listing_id, c.currency, c.valid_from, c.valid_to, p.config_id, p.price_type, p.provider_query_id
FROM characteristics c JOIN price_configs p ON p.listing_id = c.listing_id
WHERE c.entity_kind = 'listing' AND c.name = 'Currency' AND c.currency IN ('CNY', 'GBX', 'ILA', 'KWF', 'ZAC')
  AND c.valid_to >= DATE '2026-08-12' AND p.price_type = '{price_type}' AND p.listing_currency_override IS NULL"""
MISSING_CLOSE_CURRENCY_OVERRIDE_SQL = _CURRENCY_OVERRIDE.format(price_type="CLOSE")
MISSING_REALTIME_CURRENCY_OVERRIDE_SQL = _CURRENCY_OVERRIDE.format(price_type="REALTIME")

_MEMBER_IDENTIFIERS = f"""WITH base AS (
  SELECT DISTINCT i.security_id, i.listing_id
  FROM index_timespans t JOIN timespan_members m ON m.timespan_id = t.timespan_id AND m.config_id = t.config_id
  JOIN instruments i ON i.listing_id = m.listing_id AND i.security_type = 'Common Stock'
  WHERE t.valid_from = DATE '2026-08-12' AND t.type IN ('Open', 'Rebalance', 'Fixing') AND t.client_id = 3),
c AS (SELECT * FROM characteristics WHERE {_VALID_T}),
wide AS (
  SELECT b.security_id, b.listing_id, h.string_value AS country, z.string_value AS isin, g.string_value AS name,
    sh.string_value AS ms_name, rm.int_value AS rbics_id, rx.string_value AS rbics_name,
    se.stock_exchange_id, cu.currency, ri.string_value AS ric, rs.string_value AS research_symbol,
    bb.string_value AS bloomberg_ticker, et.string_value AS exchange_ticker, sd.string_value AS sedol, mi.string_value AS mic
  FROM base b
  LEFT JOIN c h ON h.entity_kind = 'security' AND h.security_id = b.security_id AND h.name = 'Country'
  LEFT JOIN c z ON z.entity_kind = 'security' AND z.security_id = b.security_id AND z.name = 'ISIN'
  LEFT JOIN c g ON g.entity_kind = 'security' AND g.security_id = b.security_id AND g.name = 'Name'
  LEFT JOIN c sh ON sh.entity_kind = 'security' AND sh.security_id = b.security_id AND sh.name = 'MSName'
  LEFT JOIN c rm ON rm.entity_kind = 'security' AND rm.security_id = b.security_id AND rm.name = 'RBICSEconomyId' AND rm.provider_query_id = 1
  LEFT JOIN c rx ON rx.entity_kind = 'security' AND rx.security_id = b.security_id AND rx.name = 'RBICSEconomyName' AND rx.provider_query_id = 1
  LEFT JOIN c se ON se.entity_kind = 'listing' AND se.listing_id = b.listing_id AND se.name = 'StockExchangeId'
  LEFT JOIN c cu ON cu.entity_kind = 'listing' AND cu.listing_id = b.listing_id AND cu.name = 'Currency'
  LEFT JOIN c ri ON ri.entity_kind = 'listing' AND ri.listing_id = b.listing_id AND ri.name = 'RIC'
  LEFT JOIN c rs ON rs.entity_kind = 'listing' AND rs.listing_id = b.listing_id AND rs.name = 'ResearchSymbol'
  LEFT JOIN c bb ON bb.entity_kind = 'listing' AND bb.listing_id = b.listing_id AND bb.name = 'BloombergTicker' AND bb.provider_query_id = 22
  LEFT JOIN c et ON et.entity_kind = 'listing' AND et.listing_id = b.listing_id AND et.name = 'ExchangeTicker'
  LEFT JOIN c sd ON sd.entity_kind = 'listing' AND sd.listing_id = b.listing_id AND sd.name = 'Sedol'
  LEFT JOIN c mi ON mi.entity_kind = 'exchange' AND mi.stock_exchange_id = se.stock_exchange_id AND mi.name = 'MIC')"""

INCOMPLETE_MEMBER_IDENTIFIERS_SQL = f"""{_MEMBER_IDENTIFIERS}
SELECT DISTINCT * FROM wide
WHERE country IS NULL OR isin IS NULL OR name IS NULL OR ms_name IS NULL OR rbics_id IS NULL OR rbics_name IS NULL
  OR stock_exchange_id IS NULL OR currency IS NULL OR ric IS NULL OR bloomberg_ticker IS NULL
  OR exchange_ticker IS NULL OR sedol IS NULL OR sedol = '' OR mic IS NULL"""

IDENTIFIER_COVERAGE_SQL = f"""{_MEMBER_IDENTIFIERS},
per AS (SELECT listing_id,
  max(country IS NOT NULL)::INT AS country, max(isin IS NOT NULL)::INT AS isin, max(name IS NOT NULL)::INT AS name,
  max(ms_name IS NOT NULL)::INT AS ms_name, max(rbics_id IS NOT NULL)::INT AS rbics_id,
  max(rbics_name IS NOT NULL)::INT AS rbics_name, max(stock_exchange_id IS NOT NULL)::INT AS stock_exchange_id,
  max(currency IS NOT NULL)::INT AS currency, max(ric IS NOT NULL)::INT AS ric,
  max(research_symbol IS NOT NULL)::INT AS research_symbol, max(bloomberg_ticker IS NOT NULL)::INT AS bloomberg_ticker,
  max(exchange_ticker IS NOT NULL)::INT AS exchange_ticker, max(coalesce(sedol <> '', false))::INT AS sedol,
  max(mic IS NOT NULL)::INT AS mic
  FROM wide GROUP BY listing_id),
tot AS (SELECT count(*) AS n_members, coalesce(sum(country), 0) AS country, coalesce(sum(isin), 0) AS isin,
  coalesce(sum(name), 0) AS name, coalesce(sum(ms_name), 0) AS ms_name, coalesce(sum(rbics_id), 0) AS rbics_id,
  coalesce(sum(rbics_name), 0) AS rbics_name, coalesce(sum(stock_exchange_id), 0) AS stock_exchange_id,
  coalesce(sum(currency), 0) AS currency, coalesce(sum(ric), 0) AS ric, coalesce(sum(research_symbol), 0) AS research_symbol,
  coalesce(sum(bloomberg_ticker), 0) AS bloomberg_ticker, coalesce(sum(exchange_ticker), 0) AS exchange_ticker,
  coalesce(sum(sedol), 0) AS sedol, coalesce(sum(mic), 0) AS mic FROM per)
SELECT attribute, n_members, n_with_value::BIGINT AS n_with_value,
  CASE WHEN n_members > 0 THEN n_with_value / n_members END AS coverage
FROM (UNPIVOT tot ON country, isin, name, ms_name, rbics_id, rbics_name, stock_exchange_id, currency, ric,
  research_symbol, bloomberg_ticker, exchange_ticker, sedol, mic INTO NAME attribute VALUE n_with_value)"""

INCOMPLETE_FIXING_IDENTIFIERS_SQL = f"""WITH owners AS (SELECT DISTINCT variation_id, client_id FROM index_timespans
  WHERE client_id IN (9, 12, 20, 31, 32) AND variation_id IS NOT NULL),
base AS (SELECT o.client_id, f.variation_id, f.fixing_date, f.security_id, f.listing_id, i.issuer_id
  FROM fixing_members f JOIN owners o USING (variation_id)
  JOIN (SELECT DISTINCT security_id, issuer_id FROM instruments WHERE security_type = 'Common Stock') i USING (security_id)
  WHERE f.fixing_date >= DATE '2026-07-01' AND f.variation_id NOT IN (1441, 2039, 2152)),
c AS (SELECT * FROM characteristics WHERE {_VALID_T})
SELECT DISTINCT * FROM (
  SELECT b.client_id, b.variation_id, b.fixing_date, b.security_id, b.listing_id,
    a1.string_value AS ms_company_id, a2.string_value AS ms_country_of_classification,
    a3.string_value AS ms_country_of_domicile, a4.string_value AS ms_market_segment, a5.string_value AS ms_region,
    s1.string_value AS ms_name, s2.string_value AS gics_level4_code, l1.string_value AS ms_share_class_id,
    l2.stock_exchange_id, l3.currency, l4.string_value AS ric, l5.string_value AS bloomberg_ticker,
    l6.string_value AS exchange_ticker, l7.string_value AS sedol
  FROM base b
  LEFT JOIN c a1 ON a1.entity_kind = 'issuer' AND a1.issuer_id = b.issuer_id AND a1.name = 'MSCompanyId'
  LEFT JOIN c a2 ON a2.entity_kind = 'issuer' AND a2.issuer_id = b.issuer_id AND a2.name = 'MSCountryOfClassification'
  LEFT JOIN c a3 ON a3.entity_kind = 'issuer' AND a3.issuer_id = b.issuer_id AND a3.name = 'MSCountryOfDomicile'
  LEFT JOIN c a4 ON a4.entity_kind = 'issuer' AND a4.issuer_id = b.issuer_id AND a4.name = 'MSMarketSegment'
  LEFT JOIN c a5 ON a5.entity_kind = 'issuer' AND a5.issuer_id = b.issuer_id AND a5.name = 'MSRegion'
  LEFT JOIN c s1 ON s1.entity_kind = 'security' AND s1.security_id = b.security_id AND s1.name = 'MSName'
  LEFT JOIN c s2 ON s2.entity_kind = 'security' AND s2.security_id = b.security_id AND s2.name = 'GICSLevel4Code'
  LEFT JOIN c l1 ON l1.entity_kind = 'listing' AND l1.listing_id = b.listing_id AND l1.name = 'MSShareClassId'
  LEFT JOIN c l2 ON l2.entity_kind = 'listing' AND l2.listing_id = b.listing_id AND l2.name = 'StockExchangeId'
  LEFT JOIN c l3 ON l3.entity_kind = 'listing' AND l3.listing_id = b.listing_id AND l3.name = 'Currency'
  LEFT JOIN c l4 ON l4.entity_kind = 'listing' AND l4.listing_id = b.listing_id AND l4.name = 'RIC'
  LEFT JOIN c l5 ON l5.entity_kind = 'listing' AND l5.listing_id = b.listing_id AND l5.name = 'BloombergTicker' AND l5.provider_query_id = 22
  LEFT JOIN c l6 ON l6.entity_kind = 'listing' AND l6.listing_id = b.listing_id AND l6.name = 'ExchangeTicker'
  LEFT JOIN c l7 ON l7.entity_kind = 'listing' AND l7.listing_id = b.listing_id AND l7.name = 'Sedol')
WHERE coalesce(stock_exchange_id NOT IN (174, 180), true)
  AND (ms_company_id IS NULL OR ms_country_of_classification IS NULL OR ms_country_of_domicile IS NULL
    OR ms_market_segment IS NULL OR ms_region IS NULL OR ms_name IS NULL OR gics_level4_code IS NULL
    OR ms_share_class_id IS NULL OR stock_exchange_id IS NULL OR currency IS NULL OR ric IS NULL
    OR bloomberg_ticker IS NULL OR exchange_ticker IS NULL OR sedol IS NULL)"""

RIC_MISMATCHES_SQL = f"""WITH base AS (SELECT DISTINCT m.security_id, m.listing_id
  FROM index_timespans t JOIN timespan_members m USING (timespan_id)
  WHERE t.valid_from = DATE '2026-08-12' AND t.type = 'Open' AND m.fraction IS NOT NULL AND m.fraction <> 0
    AND m.listing_id IN (SELECT listing_id FROM instruments WHERE security_type = 'Common Stock')),
c AS (SELECT * FROM characteristics WHERE {_VALID_T})
SELECT DISTINCT b.security_id, s.string_value AS isin, b.listing_id, r.string_value AS ric, r.provider_query_id,
  r.valid_from AS ric_valid_from, p.string_value AS pqid_56, p.valid_from AS pqid_56_valid_from, 'Check' AS matching
FROM base b
JOIN c s ON s.entity_kind = 'security' AND s.name = 'ISIN' AND s.security_id = b.security_id
JOIN c r ON r.entity_kind = 'listing' AND r.name = 'RIC' AND r.listing_id = b.listing_id
JOIN c p ON p.entity_kind = 'provider_symbol' AND p.provider_query_id = 56 AND p.listing_id = b.listing_id
WHERE NOT coalesce(r.string_value = p.string_value, false)"""

NAME_MISMATCHES_SQL = f"""WITH snaps AS (SELECT t.* FROM index_timespans t
  WHERE t.valid_from = DATE '2026-08-12' AND t.type IN ('Open', 'Rebalance', 'Fixing')
    AND EXISTS (SELECT 1 FROM calc_securities c WHERE c.timespan_id = t.timespan_id AND c.name = t.type
      AND c.the_date = t.valid_from AND c.client_id = 3)),
base AS (SELECT DISTINCT m.security_id FROM snaps t JOIN timespan_members m USING (timespan_id)
  WHERE m.fraction IS NOT NULL AND m.fraction <> 0
    AND m.listing_id IN (SELECT listing_id FROM instruments WHERE security_type = 'Common Stock')),
c AS (SELECT * FROM characteristics WHERE {_VALID_T} AND entity_kind = 'security')
SELECT DISTINCT b.security_id, s.string_value AS isin, n1.string_value AS name_pqid_1, n2.string_value AS name_pqid_42,
  'Check' AS matching
FROM base b
JOIN c s ON s.name = 'ISIN' AND s.security_id = b.security_id
JOIN c n1 ON n1.name = 'Name' AND n1.provider_query_id = 1 AND n1.security_id = b.security_id
JOIN c n2 ON n2.name = 'MSName' AND n2.provider_query_id = 42 AND n2.security_id = b.security_id
WHERE NOT coalesce(lower(n1.string_value) = lower(n2.string_value), false)"""

DUPLICATE_PROVIDER_SYMBOLS_SQL = """SELECT string_value, count(*) AS ct FROM characteristics
WHERE entity_kind = 'provider_symbol' AND provider_query_id = 22 AND valid_to > DATE '2026-08-12'
GROUP BY string_value HAVING count(*) > 1"""

ATTRIBUTE_AS_OF_SQL = f"""SELECT security_id, string_value, provider_query_id, valid_from, valid_to FROM characteristics
WHERE entity_kind = 'security' AND name = 'ISIN' AND {_VALID_T}"""

ATTRIBUTE_SNAPSHOT_WIDE_SQL = f"""WITH c AS (SELECT * FROM characteristics WHERE entity_kind = 'security' AND {_VALID_T}),
e AS (SELECT DISTINCT security_id FROM c)
SELECT DISTINCT e.security_id, a1.string_value AS isin, a2.string_value AS name, a3.string_value AS country,
  a4.string_value AS ms_name, a5.int_value AS rbics_economy_id, a6.string_value AS rbics_economy_name,
  a7.string_value AS gics_level4_code
FROM e
LEFT JOIN c a1 ON a1.security_id = e.security_id AND a1.name = 'ISIN'
LEFT JOIN c a2 ON a2.security_id = e.security_id AND a2.name = 'Name'
LEFT JOIN c a3 ON a3.security_id = e.security_id AND a3.name = 'Country'
LEFT JOIN c a4 ON a4.security_id = e.security_id AND a4.name = 'MSName'
LEFT JOIN c a5 ON a5.security_id = e.security_id AND a5.name = 'RBICSEconomyId'
LEFT JOIN c a6 ON a6.security_id = e.security_id AND a6.name = 'RBICSEconomyName'
LEFT JOIN c a7 ON a7.security_id = e.security_id AND a7.name = 'GICSLevel4Code'"""

LISTING_EXCHANGE_MIC_SQL = f"""WITH c AS (SELECT * FROM characteristics WHERE {_VALID_T})
SELECT DISTINCT i.listing_id, x.stock_exchange_id, m.string_value AS mic
FROM instruments i
LEFT JOIN c x ON x.entity_kind = 'listing' AND x.name = 'StockExchangeId' AND x.listing_id = i.listing_id
LEFT JOIN c m ON m.entity_kind = 'exchange' AND m.name = 'MIC' AND m.stock_exchange_id = x.stock_exchange_id"""

ISIN_COLLISIONS_SQL = f"""SELECT string_value AS isin, count(DISTINCT security_id) AS n_securities,
  list_sort(list_distinct(list(security_id))) AS security_ids
FROM characteristics WHERE entity_kind = 'security' AND name = 'ISIN' AND {_VALID_T} AND string_value IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT security_id) > 1"""

_ENTITY_KEY = """CASE entity_kind WHEN 'security' THEN security_id WHEN 'listing' THEN listing_id
  WHEN 'issuer' THEN issuer_id WHEN 'exchange' THEN stock_exchange_id WHEN 'variation' THEN index_variation_id
  WHEN 'provider_symbol' THEN listing_id WHEN 'calendar' THEN calendar_id END"""

ATTRIBUTE_VALIDITY_ERRORS_SQL = f"""SELECT entity_kind, ({_ENTITY_KEY})::BIGINT AS entity_key, name, provider_query_id,
  valid_from, valid_to, CASE WHEN valid_to IS NULL THEN 'open_null' ELSE 'inverted' END AS problem
FROM characteristics WHERE valid_to IS NULL OR valid_from > valid_to"""

ATTRIBUTE_VERSION_OVERLAPS_SQL = f"""WITH r AS (SELECT row_number() OVER () AS rid, entity_kind, ({_ENTITY_KEY})::BIGINT AS entity_key,
    name, provider_query_id, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to
  FROM characteristics WHERE valid_from <= valid_to OR valid_to IS NULL),
pairs AS (SELECT a.entity_kind, a.entity_key, a.name, a.provider_query_id, count(*) AS n_overlap_pairs
  FROM r a JOIN r b ON a.rid < b.rid AND a.entity_kind = b.entity_kind
    AND a.entity_key IS NOT DISTINCT FROM b.entity_key AND a.name IS NOT DISTINCT FROM b.name
    AND a.provider_query_id IS NOT DISTINCT FROM b.provider_query_id
    AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
  GROUP BY 1, 2, 3, 4),
n AS (SELECT entity_kind, entity_key, name, provider_query_id, count(*) AS n_versions FROM r GROUP BY 1, 2, 3, 4)
SELECT n.entity_kind, n.entity_key, n.name, n.provider_query_id, n.n_versions, p.n_overlap_pairs
FROM n JOIN pairs p ON n.entity_kind = p.entity_kind AND n.entity_key IS NOT DISTINCT FROM p.entity_key
  AND n.name IS NOT DISTINCT FROM p.name AND n.provider_query_id IS NOT DISTINCT FROM p.provider_query_id"""

RIC_CHANGES_SQL = """WITH r AS (SELECT listing_id, string_value FROM characteristics
  WHERE entity_kind = 'listing' AND name = 'RIC' AND string_value IS NOT NULL),
o AS (SELECT listing_id, list_sort(list_distinct(list(string_value))) AS s FROM characteristics
  WHERE entity_kind = 'listing' AND name = 'RIC' AND string_value IS NOT NULL
    AND valid_from <= DATE '2026-07-13' AND valid_to >= DATE '2026-07-13' GROUP BY 1),
n AS (SELECT listing_id, list_sort(list_distinct(list(string_value))) AS s FROM characteristics
  WHERE entity_kind = 'listing' AND name = 'RIC' AND string_value IS NOT NULL
    AND valid_from <= DATE '2026-08-12' AND valid_to >= DATE '2026-08-12' GROUP BY 1)
SELECT coalesce(o.listing_id, n.listing_id) AS listing_id, coalesce(o.s, []::VARCHAR[]) AS old_rics,
  coalesce(n.s, []::VARCHAR[]) AS new_rics
FROM o FULL JOIN n ON o.listing_id IS NOT DISTINCT FROM n.listing_id
WHERE coalesce(o.s, []::VARCHAR[]) <> coalesce(n.s, []::VARCHAR[])"""

REALTIME_VARIATIONS_SQL = f"""SELECT index_variation_id, count(*) AS n_versions,
  bool_or(bool_value IS NULL OR NOT bool_value) AS has_false
FROM characteristics WHERE entity_kind = 'variation' AND name = 'IsEnabledForRealtime' AND {_VALID_T}
GROUP BY 1 HAVING bool_or(coalesce(bool_value, false))"""

PRICE_CONFIG_DUPLICATES_SQL = """SELECT config_id, listing_id, price_type, count(*) AS n_rows,
  count(DISTINCT provider_query_id) AS n_providers, count(DISTINCT listing_currency_override) AS n_overrides
FROM price_configs GROUP BY 1, 2, 3 HAVING count(*) > 1"""
