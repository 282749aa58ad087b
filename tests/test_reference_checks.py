"""Reference-data, late-action and sector checks on small made-up tables, with the expected
rows written out. All of it is invented for the tests."""

import datetime as dt

import pytest

from indexguard.config import RunClock
from indexguard.operators.attributes import KIND_KEYS
from indexguard.plans import corporate_actions, refdata, sectors

T = dt.date(2026, 8, 12)
DAY = dt.timedelta(days=1)
OPEN_END = dt.date(9999, 12, 31)

CHARACTERISTICS = (
    "entity_kind string, security_id bigint, listing_id bigint, issuer_id bigint, stock_exchange_id int, "
    "index_variation_id bigint, calendar_id int, name string, provider_query_id int, string_value string, "
    "int_value bigint, bool_value boolean, currency string, valid_from date, valid_to date"
)
TIMESPANS = "timespan_id bigint, variation_id bigint, config_id bigint, valid_from date, type string, masterdata_id bigint, client_id int"
MEMBERS = "timespan_id bigint, config_id bigint, security_id bigint, listing_id bigint, fraction double"
INSTRUMENTS = "listing_id bigint, security_id bigint, issuer_id bigint, security_type string"
CALCULATED = (
    "config_id bigint, variation_id bigint, timespan_id bigint, security_id bigint, listing_id bigint, client_id int, "
    "stock_exchange_id int, currency string, name string, the_date date"
)
PRICE_CONFIGS = "config_id bigint, listing_id bigint, price_type string, provider_query_id int, listing_currency_override string"

VALUE_COLUMNS = {
    "StockExchangeId": "stock_exchange_id",
    "Currency": "currency",
    "TradingStatus": "int_value",
    "RBICSEconomyId": "int_value",
    "IsEnabledForRealtime": "bool_value",
}
COLUMNS = [field.split()[0] for field in CHARACTERISTICS.split(", ")]


def attribute(kind, key, name, value, provider=1, start=dt.date(2020, 1, 1), end=OPEN_END):
    row = {"entity_kind": kind, KIND_KEYS[kind]: key, "name": name, "provider_query_id": provider,
           "valid_from": start, "valid_to": end, VALUE_COLUMNS.get(name, "string_value"): value}
    return tuple(row.get(c) for c in COLUMNS)


def symbol(listing, value, provider, start=dt.date(2020, 1, 1), end=OPEN_END):
    return attribute("provider_symbol", listing, None, value, provider, start, end)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def in_order(*expected):
    return sorted(expected, key=repr)


@pytest.fixture
def opened(spark):
    """One Open snapshot of client 3 on the run date."""
    return spark.createDataFrame([(1, 10, 100, T, "Open", 5, 3)], TIMESPANS)


def members_of(spark, keys, weightless=()):
    """Members whose security has ten times the listing's id."""
    return spark.createDataFrame([(1, 100, 10 * k, k, 0.0 if k in weightless else 0.5) for k in keys], MEMBERS)


def common_stocks(spark, keys, funds=()):
    return spark.createDataFrame([(k, 10 * k, 100 * k, "ETF" if k in funds else "Common Stock") for k in keys], INSTRUMENTS)


def test_missing_realtime_config(spark):
    timespans = spark.createDataFrame([(1, 10, 100, T, "Open", 5, 3), (2, 20, 200, T, "Open", 5, 3)], TIMESPANS)
    calculated = spark.createDataFrame([
        (100, 10, 1, 10, 1, 3, 8, "GBP", "Open", T),  # has a closing price only
        (100, 10, 1, 20, 2, 3, 5, "USD", "Open", T),
        (100, 10, 1, 20, 2, 3, 5, "USD", "Open", T),
        (100, 10, 1, 30, 3, 3, 8, "GBP", "Open", T),  # configured
        (200, 20, 2, 40, 4, 3, 8, "GBP", "Open", T),  # index without real time
        (100, 10, 1, 50, 5, 3, 8, "GBP", "Close", T),
        (100, 10, 1, 60, 6, 3, None, None, "Open", T),
        (100, 10, 1, 70, 7, 3, 8, "GBP", "Open", T - DAY),
    ], CALCULATED)
    configs = spark.createDataFrame([(100, 1, "CLOSE", 1, None), (100, 3, "REALTIME", 38, None)], PRICE_CONFIGS)
    chars = spark.createDataFrame([
        attribute("variation", 10, "IsEnabledForRealtime", True),
        attribute("variation", 20, "IsEnabledForRealtime", False),
        attribute("variation", 20, "IsEnabledForRealtime", True, end=T - DAY),
    ], CHARACTERISTICS)
    found = refdata.missing_realtime_config(calculated, timespans, chars, configs, T)
    assert rows(found) == in_order(
        (100, 38, "REALTIME", 1, "GBP", 1), (100, 6, "REALTIME", 2, None, 1), (100, 6, "REALTIME", 6, None, 1)
    )


def test_missing_realtime_symbol(spark, opened):
    calculated = spark.createDataFrame(
        [(100, 10, 1, 10 * k, k, 3, 8, "GBP", "Open", T) for k in range(1, 7)], CALCULATED)
    configs = spark.createDataFrame(
        [(100, k, "REALTIME", 22 if k == 5 else 6, None) for k in range(1, 6)] + [(100, 6, "CLOSE", 6, None)], PRICE_CONFIGS)
    chars = spark.createDataFrame([
        attribute("listing", 1, "RIC", "A.X"),
        attribute("listing", 1, "TradingStatus", 0),
        symbol(2, "b", 6, end=T),  # expires on the run date
        attribute("listing", 2, "RIC", "B.X"),
        attribute("listing", 2, "TradingStatus", 1),
        symbol(3, "c", 6, start=T + 10 * DAY),  # a future symbol is enough
        symbol(4, "d", 38),  # another provider's
    ], CHARACTERISTICS)
    found = refdata.missing_realtime_symbol(calculated, opened, configs, chars, T)
    assert rows(found) == in_order((10, 1, 6, "A.X", None), (20, 2, 6, "B.X", 1), (40, 4, 6, None, None))


def test_missing_currency_overrides(spark):
    chars = spark.createDataFrame([
        attribute("listing", 1, "Currency", "GBX", end=T),
        attribute("listing", 2, "Currency", "GBX"),
        attribute("listing", 3, "Currency", "USD"),
        attribute("listing", 4, "Currency", "ZAC", end=T - DAY),
        attribute("listing", 5, "Currency", "ILA"),
    ], CHARACTERISTICS)
    configs = spark.createDataFrame(
        [(100, 1, "CLOSE", 1, None), (100, 2, "CLOSE", 1, "GBP"), (100, 3, "CLOSE", 1, None), (100, 4, "CLOSE", 1, None),
         (100, 5, "REALTIME", 6, None)], PRICE_CONFIGS)
    shown = ("listing_id", "currency", "config_id", "price_type", "provider_query_id")
    assert rows(refdata.missing_currency_override(chars, configs, T, "CLOSE"), *shown) == [(1, "GBX", 100, "CLOSE", 1)]
    assert rows(refdata.missing_currency_override(chars, configs, T, "REALTIME"), *shown) == [(5, "ILA", 100, "REALTIME", 6)]


def identified(k, exchange, without=None):
    """Every identifier of listing ``k``, its security and issuer, but for one."""
    named = [
        ("security", 10 * k, "Country", "GB", 1), ("security", 10 * k, "ISIN", f"XX{k}", 1), ("security", 10 * k, "Name", "Alpha", 1),
        ("security", 10 * k, "MSName", "Alpha", 42), ("security", 10 * k, "RBICSEconomyId", 15, 1),
        ("security", 10 * k, "RBICSEconomyName", "Energy", 1), ("security", 10 * k, "GICSLevel4Code", "10", 1),
        ("listing", k, "StockExchangeId", exchange, 1), ("listing", k, "Currency", "GBP", 1), ("listing", k, "RIC", "A.X", 1),
        ("listing", k, "ResearchSymbol", "0P1", 1), ("listing", k, "BloombergTicker", "A LN", 22),
        ("listing", k, "ExchangeTicker", "A", 1), ("listing", k, "Sedol", "B1", 1), ("listing", k, "MSShareClassId", "0P", 1),
        ("issuer", 100 * k, "MSCompanyId", "0C", 1), ("issuer", 100 * k, "MSCountryOfClassification", "GBR", 1),
        ("issuer", 100 * k, "MSCountryOfDomicile", "GBR", 1), ("issuer", 100 * k, "MSMarketSegment", "DM", 1),
        ("issuer", 100 * k, "MSRegion", "Europe", 1),
    ]
    return [attribute(*a) for a in named if a[2] != without]


def missing_columns(df):
    """The empty identifiers by listing; none may be reported twice."""
    found = [(r["listing_id"], {c for c, v in r.asDict().items() if v in (None, "")} - {"research_symbol"}) for r in df.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def test_incomplete_member_identifiers(spark, opened):
    lacking = {
        "Country": {"country"}, "ISIN": {"isin"}, "Name": {"name"}, "MSName": {"ms_name"}, "RBICSEconomyId": {"rbics_id"},
        "RBICSEconomyName": {"rbics_name"}, "StockExchangeId": {"stock_exchange_id", "mic"}, "Currency": {"currency"},
        "RIC": {"ric"}, "BloombergTicker": {"bloomberg_ticker"}, "ExchangeTicker": {"exchange_ticker"}, "Sedol": {"sedol"},
    }
    chars = [attribute("exchange", 8, "MIC", "XLON")]
    for k, name in enumerate(lacking, 1):
        chars += identified(k, 8, without=name)
    chars += identified(20, 8)
    chars += identified(21, 8, without="ResearchSymbol")
    chars += identified(22, 9)  # an exchange without a code
    chars += identified(23, 8, without="Sedol") + [attribute("listing", 23, "Sedol", "")]
    chars += identified(24, 8, without="BloombergTicker") + [attribute("listing", 24, "BloombergTicker", "A LN", 1)]
    chars += identified(25, 8) + [attribute("listing", 25, "RIC", None)]  # beside a good version
    chars += identified(26, 8, without="RIC") + [attribute("listing", 26, "RIC", "A.X", end=T - DAY)]
    chars += identified(27, 8, without="RIC")  # a fund
    keys = [*range(1, len(lacking) + 1), *range(20, 28)]
    found = refdata.incomplete_member_identifiers(
        opened, members_of(spark, keys), common_stocks(spark, keys, funds=(27,)), spark.createDataFrame(chars, CHARACTERISTICS), T)
    assert missing_columns(found) == dict(enumerate(lacking.values(), 1)) | {
        22: {"mic"}, 23: {"sedol"}, 24: {"bloomberg_ticker"}, 25: {"ric"}, 26: {"ric"}}


def test_incomplete_fixing_identifiers(spark):
    lacking = {
        "MSCompanyId": {"ms_company_id"}, "MSCountryOfClassification": {"ms_country_of_classification"},
        "MSCountryOfDomicile": {"ms_country_of_domicile"}, "MSMarketSegment": {"ms_market_segment"}, "MSRegion": {"ms_region"},
        "MSName": {"ms_name"}, "GICSLevel4Code": {"gics_level4_code"}, "MSShareClassId": {"ms_share_class_id"},
        "StockExchangeId": {"stock_exchange_id"}, "Currency": {"currency"}, "RIC": {"ric"},
        "BloombergTicker": {"bloomberg_ticker"}, "ExchangeTicker": {"exchange_ticker"}, "Sedol": {"sedol"},
    }
    chars = []
    for k, name in enumerate(lacking, 1):
        chars += identified(k, 8, without=name)
    chars += identified(20, 8)
    chars += identified(21, 174, without="RIC")  # an exchange left out of the check
    for k in (22, 23, 24):
        chars += identified(k, 8, without="RIC")
    day = dt.date(2026, 8, 3)
    fixed = [(1, 10, day, 10 * k, k) for k in [*range(1, len(lacking) + 1), 20, 21]]
    fixed += [(2, 10, dt.date(2026, 6, 30), 220, 22), (3, 1441, day, 230, 23), (4, 11, day, 240, 24), fixed[0]]
    fixing = spark.createDataFrame(fixed, "rebalance_id bigint, variation_id bigint, fixing_date date, security_id bigint, listing_id bigint")
    owned = spark.createDataFrame(
        [(1, 10, 100, T, "Open", 5, 9), (2, 1441, 100, T, "Open", 5, 9), (3, 11, 100, T, "Open", 5, 3)], TIMESPANS)
    found = refdata.incomplete_fixing_identifiers(
        fixing, owned, common_stocks(spark, range(1, 30)), spark.createDataFrame(chars, CHARACTERISTICS), T)
    assert missing_columns(found) == dict(enumerate(lacking.values(), 1))


def test_ric_mismatches(spark, opened):
    pairs = {1: ("A.X", "A.X"), 2: ("A.X", "B.X"), 3: ("A.X", "a.x"), 4: ("A.X", None), 5: (None, None), 6: ("A.X", "B.X")}
    chars = [attribute("security", 10 * k, "ISIN", f"XX{k}") for k in range(1, 9)]
    for k, (ric, other) in pairs.items():
        chars += [attribute("listing", k, "RIC", ric), symbol(k, other, 56)]
    chars += [attribute("listing", 7, "RIC", "A.X"), symbol(7, "B.X", 22)]  # no symbol of the compared provider
    chars += [attribute("listing", 8, "RIC", "A.X"), symbol(8, "B.X", 56, end=T - DAY)]
    found = refdata.ric_mismatches(
        opened, members_of(spark, range(1, 9), weightless=(6,)), common_stocks(spark, range(1, 9)),
        spark.createDataFrame(chars, CHARACTERISTICS), T)
    assert rows(found, "security_id", "isin", "listing_id", "ric", "pqid_56", "matching") == in_order(
        (20, "XX2", 2, "A.X", "B.X", "Check"), (30, "XX3", 3, "A.X", "a.x", "Check"),
        (40, "XX4", 4, "A.X", None, "Check"), (50, "XX5", 5, None, None, "Check"))


def test_name_mismatches(spark, opened):
    pairs = {1: ("Alpha", "ALPHA"), 2: ("Alpha", "Beta"), 3: ("Alpha", None), 4: ("Alpha", "Alpha "), 5: ("Alpha", "Beta")}
    chars = [attribute("security", 10 * k, "ISIN", f"XX{k}") for k in range(1, 7)]
    for k, (name, other) in pairs.items():
        chars += [attribute("security", 10 * k, "Name", name), attribute("security", 10 * k, "MSName", other, 42)]
    chars += [attribute("security", 60, "Name", "Alpha"), attribute("security", 60, "MSName", "Beta", 1)]  # wrong provider
    calculated = spark.createDataFrame([(100, 10, 1, 10, 1, 3, 8, "GBP", "Open", T)], CALCULATED)
    args = (members_of(spark, range(1, 7), weightless=(5,)), calculated, common_stocks(spark, range(1, 7)),
            spark.createDataFrame(chars, CHARACTERISTICS), T)
    assert rows(refdata.name_mismatches(opened, *args)) == in_order(
        (20, "XX2", "Alpha", "Beta", "Check"), (30, "XX3", "Alpha", None, "Check"), (40, "XX4", "Alpha", "Alpha ", "Check"))
    assert rows(refdata.name_mismatches(opened, *args, types=("Fixing",))) == []


def test_duplicate_provider_symbols(spark):
    chars = spark.createDataFrame([
        symbol(1, "A LN", 22), symbol(2, "A LN", 22), symbol(3, "a ln", 22), symbol(4, "A LN", 56),
        symbol(5, "B LN", 22), symbol(6, "B LN", 22, end=T),  # expires on the run date
        symbol(7, None, 22), symbol(8, None, 22),
    ], CHARACTERISTICS)
    assert rows(refdata.duplicate_provider_symbols(chars, T)) == in_order(("A LN", 2), (None, 2))


def test_late_corporate_actions(spark, opened):
    morning, noon = dt.datetime(2026, 8, 12, 9), dt.datetime(2026, 8, 12, 12)
    updates = spark.createDataFrame([
        ("XX1", "today", 7, 2, morning), ("XX1", "today", 7, 2, noon), ("XX1", "horizon", 7, 2, morning),
        ("XX1", "later", 7, 2, morning), ("XX1", "updated yesterday", 7, 2, morning - DAY),
        ("XX1", "unconfirmed", 7, 1, morning), ("XX1", "other provider", 8, 2, morning),
        ("XX1", "after the run", 7, 2, dt.datetime(2026, 8, 12, 16, 31)), ("XX2", "no weight", 7, 2, morning),
    ], "isin string, provider_event_id string, provider_id int, status_id int, last_updated_at timestamp_ntz")
    friday, monday = dt.date(2026, 8, 14), dt.date(2026, 8, 17)
    paid = [(1, None, None, None, "GBP")]
    actions = spark.createDataFrame([
        (1, 10, "today", "Cash Dividend", T, paid), (2, 10, "horizon", "Merger", monday, None),
        (3, 10, "later", "Split", monday + DAY, None), (4, 10, "updated yesterday", "Spin-off", friday, None),
        (5, 10, "unconfirmed", "Rights Issue", friday, None), (6, 10, "other provider", "Takeover", friday, None),
        (7, 10, "after the run", "Delisting", friday, None), (8, 20, "no weight", "Merger", friday, None),
    ], "action_id bigint, security_id bigint, provider_action_id string, action_name string, effective_date date, dividends "
       "array<struct<gross_distribution_rate: int, non_taxable_amount: int, pid: int, non_pid: int, currency: string>>")
    chars = spark.createDataFrame(
        [attribute("security", 10 * k, name, value) for k in (1, 2) for name, value in (("ISIN", f"XX{k}"), ("Name", "Alpha"))],
        CHARACTERISTICS)
    found = corporate_actions.late_corporate_actions(
        updates, chars, actions, opened, members_of(spark, (1, 2), weightless=(2,)), RunClock.at(T))
    assert rows(found) == in_order(
        ("XX1", "Alpha", "Cash Dividend", T, 1, None, None, None, "GBP", noon),
        ("XX1", "Alpha", "Merger", monday, None, None, None, None, None, morning))


def test_sector_mismatches(spark, opened):
    chars = []
    for k in range(1, 8):
        chars += [attribute("security", 10 * k, "ISIN", None if k == 7 else f"XX{k}"),
                  attribute("security", 10 * k, "RBICSEconomyId", None if k == 5 else 15),
                  attribute("security", 10 * k, "RBICSEconomyName", "Energy")]
    facts = spark.createDataFrame([
        ("XX1", 15, "Energy \t", T - 4 * DAY),  # the same but for white space
        ("XX2", 15, "Energy", T - 5 * DAY),  # too old
        ("XX3", 15, "Energy", T), ("XX3", 20, "Energy", T),  # the greater code counts
        ("XX4", 15, "energy", T), ("XX4", 15, "Energy", T - DAY),
        ("XX5", None, "Energy", T),
    ], "isin string, rbics_econ_num bigint, rbics_econ_name string, date date")
    found = sectors.sector_mismatches(
        facts, opened, members_of(spark, range(1, 8), weightless=(6,)), spark.createDataFrame(chars, CHARACTERISTICS), T)
    shown = ("isin", "in_house_num", "provider_num", "provider_name", "name_match", "num_match")
    assert rows(found, *shown) == in_order(
        ("XX2", 15, None, None, False, False), ("XX3", 15, 20, "Energy", True, False),
        ("XX4", 15, 15, "energy", False, True), ("XX5", None, None, "Energy", True, False),
        (None, 15, None, None, False, False))
