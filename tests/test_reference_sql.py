"""Every job that has reference SQL returns exactly what the SQL returns, on the
sample tables and on the small tables full of NULLs, repeats and repeated keys."""

import pytest

from helpers import duck_rows, duck_views, reference_sql, spark_rows, without_year_sign
from indexguard import jobs

SQL = reference_sql()
# The streamed feed load must equal the batch load.
SQL["ca_feed_stream_ingest"] = SQL["ca_feed_ingest"]
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_views(odd)


def _compare(spark, data_dir, con, name):
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(con, SQL[name])
    assert df.columns == cols
    assert without_year_sign(spark_rows(df)) == without_year_sign(expected)
    return sum(expected.values())


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_sample(spark, sf001, duck_sf, name):
    _compare(spark, sf001, duck_sf, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, name):
    _compare(spark, odd, duck_odd, name)


def test_reference_sql_is_not_vacuous(duck_sf):
    """Agreeing on empty results proves little, so most SQL must return rows."""
    non_empty = [n for n in NAMES if duck_sf.execute(f"SELECT count(*) FROM ({SQL[n]})").fetchall()[0][0] > 0]
    assert len(non_empty) >= len(NAMES) * 0.75


def test_late_actions_keep_one_row_per_key_with_latest_update(spark, sf001, duck_sf):
    """The batch late-action check and the streamed alerts agree on keys and times."""
    from collections import Counter

    from helpers import norm

    batch = jobs.late_corporate_actions(spark, sf001).select("isin", "action_name", "effective_date", "last_updated_at")
    _, expected = duck_rows(duck_sf, SQL["late_action_stream"])
    assert spark_rows(batch) == expected
    assert Counter(norm(r.isin) for r in batch.collect()) == Counter(k[0] for k in expected.elements())


def test_client_extract_blanks_nulls_and_drops_update_time(spark, sf001):
    late = jobs.late_corporate_actions(spark, sf001)
    extract = jobs.late_action_client_extract(spark, sf001)
    assert extract.columns == [c for c in late.columns if c != "last_updated_at"]
    assert dict(extract.dtypes) == {c: "string" for c in extract.columns}
    rows = extract.collect()
    assert len(rows) == late.count() and all(v is not None for r in rows for v in r)
    blanks = late.where("gross_amount IS NULL").count()
    assert sum(1 for r in rows if r.gross_amount == "") == blanks
