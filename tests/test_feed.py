"""Feed parsing by header, quarantine reasons and the notice schedule."""

import datetime as dt

from indexguard.plans.corporate_actions import notice_schedule
from indexguard.sources.feed import feed_file_audit, feed_rejects, feed_rows

# Invented feed lines for the test.
FEED = [
    "ISIN;RIC;ConstituentName;CorpActionType;CorpActionCategory;Status;EffectiveDate",
    "XX0000000001;AAA.X;Alpha;merger;restructuring;confirmed;20260817",
    "XX0000000001;AAA.X;Alpha;merger;restructuring;confirmed;20260817",
    "XX0000000002;BBB.X;Beta;other;delisting;confirmed;20260815",
    "XX0000000003;CCC.X;Gamma;demerger;restructuring;confirmed;20260903",
    "XX0000000004;DDD.X;Delta;takeover;restructuring;pending;20260817",
    "XX0000000005;EEE.X;Epsilon;Merger;restructuring;confirmed;20260817",
    "NA;007.X;Zeta;merger;restructuring;confirmed;2026-08-17",
    "XX0000000006;FFF.X;Eta;merger;restructuring;confirmed;20260230",
    "XX0000000007;GGG.X;Theta;merger",
    "",
]
OTHER_ORDER = [
    "EffectiveDate;Status;ISIN;Comment",
    "20260901;confirmed;007;  spaced  ",
]


def lines(spark):
    rows = [("landing/a/corporateactions-2026-08-11.csv", i + 1, line) for i, line in enumerate(FEED)]
    rows += [("landing/b/corporateactions-2026-08-11.csv", i + 1, line) for i, line in enumerate(OTHER_ORDER)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_rows_are_parsed_by_their_own_header(spark):
    rows = feed_rows(lines(spark)).collect()
    assert len(rows) == 7
    other = [r for r in rows if r.path.startswith("landing/b")][0]
    assert (other.ISIN, other.Status, other.Comment, other.RIC) == ("007", "confirmed", "  spaced  ", None)
    assert other.EffectiveDate == dt.date(2026, 9, 1) and other.feed_date == dt.date(2026, 8, 11)


def test_rejects_carry_their_reason(spark):
    got = {(r.line_no, r.reason) for r in feed_rejects(lines(spark)).collect()}
    assert got == {(8, "bad_effective_date"), (9, "bad_effective_date"), (10, "field_count")}


def test_audit_counts_every_line(spark):
    audit = {r.path: r for r in feed_file_audit(lines(spark)).collect()}
    a = audit["landing/a/corporateactions-2026-08-11.csv"]
    assert a.n_lines == len(FEED)
    assert a.size_bytes == sum(len(x.encode()) + 1 for x in FEED)
    assert a.undersized


def test_notice_schedule(spark):
    chars = spark.createDataFrame(
        [("calendar", 134, dt.date(2026, 8, 31), dt.date(2026, 8, 31))],
        "entity_kind string, calendar_id int, valid_from date, valid_to date",
    )
    rows = notice_schedule(lines(spark), chars, dt.date(2026, 8, 12)).collect()
    got = sorted((r.ConstituentName, r.notice_date, r.Send_notice_today) for r in rows)
    assert got == [
        ("Alpha", dt.date(2026, 8, 12), "Yes"),
        ("Beta", dt.date(2026, 8, 12), "Yes"),
        ("Gamma", dt.date(2026, 8, 28), "No"),
    ]


def _land_files(folder):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/corporateactions-2026-08-11.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(FEED[:-1]) + "\n\n")
    with open(f"{folder}/corporateactions-2026-08-10.csv", "w", encoding="utf-8") as fh:
        fh.write("\r\n".join(OTHER_ORDER) + "\r\n")


def test_landed_files_read_as_numbered_lines(spark, scratch):
    from indexguard.sources.feed import read_feed_files

    _land_files(f"{scratch}/landing")
    lines = read_feed_files(spark, f"{scratch}/landing")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.path.rsplit("/", 1)[1], {})[r.line_no] = r.line
    first = by_file["corporateactions-2026-08-11.csv"]
    assert [first[i] for i in sorted(first)] == FEED[:-1] + [""]
    second = by_file["corporateactions-2026-08-10.csv"]
    assert [second[i] for i in sorted(second)] == OTHER_ORDER
    assert feed_rows(lines).count() == 7


def test_landed_file_sizes_flag_small_files(spark, scratch):
    import os

    from indexguard.sources.feed import landed_file_sizes

    _land_files(f"{scratch}/landing")
    os.makedirs(f"{scratch}/landing/deep/er")
    open(f"{scratch}/landing/deep/er/empty 2026-08-33.csv", "w").close()
    sizes = {r.path: r for r in landed_file_sizes(spark, f"{scratch}/landing").collect()}
    assert len(sizes) == 3
    empty = sizes["deep/er/empty 2026-08-33.csv"]
    assert (empty.feed_date, empty.size_bytes, empty.undersized) == (None, 0, True)
    small = sizes["corporateactions-2026-08-11.csv"]
    assert small.size_bytes == os.path.getsize(f"{scratch}/landing/corporateactions-2026-08-11.csv")
    assert small.undersized and small.feed_date == dt.date(2026, 8, 11)


def test_landed_file_stream_loads_new_files_once(spark, scratch):
    import shutil

    from indexguard.streaming import feed_loader

    _land_files(f"{scratch}/staged")
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    shutil.copy(f"{scratch}/staged/corporateactions-2026-08-10.csv", landing)
    state = f"{scratch}/state"
    first = feed_loader.load_available(spark, feed_loader.landed_file_stream(spark, landing), state).count()
    shutil.copy(f"{scratch}/staged/corporateactions-2026-08-11.csv", landing)
    loaded = feed_loader.load_available(spark, feed_loader.landed_file_stream(spark, landing), state)
    assert first == 1 and loaded.count() == 7
    rejects = feed_loader.loaded_rejects(spark, f"{state}/rejects")
    assert sorted(r.reason for r in rejects.collect()) == ["bad_effective_date", "bad_effective_date", "field_count"]


def test_a_file_delivered_again_replaces_its_own_rows(spark, scratch):
    import os

    from indexguard.sources.feed import landed_lines, load_feed, loaded_feed, loaded_rejects

    landing, folders = f"{scratch}/landing/a b+c", (f"{scratch}/feed", f"{scratch}/rejects")
    _land_files(landing)
    lines_read = landed_lines(spark, f"{scratch}/landing")
    assert {r.path for r in lines_read.select("path").distinct().collect()} == {f"a b+c/{name}" for name in os.listdir(landing)}

    def counts():
        load_feed(landed_lines(spark, f"{scratch}/landing"), *folders, by_file=True)
        return loaded_feed(spark, folders[0]).count(), loaded_rejects(spark, folders[1]).count()

    first = counts()
    assert counts() == first and first[0] > 1
    with open(f"{landing}/corporateactions-2026-08-11.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(FEED[:2]) + "\n")
    assert counts() == (2, 0)


def test_a_corrected_file_clears_its_old_rejects(spark, scratch):
    from indexguard.sources.feed import load_feed, loaded_feed, loaded_rejects

    folders = f"{scratch}/feed", f"{scratch}/rejects"
    load_feed(lines(spark), *folders)
    assert (loaded_feed(spark, folders[0]).count(), loaded_rejects(spark, folders[1]).count()) == (7, 3)
    good = lines(spark).where("path like 'landing/b%'")
    load_feed(good, *folders)
    assert loaded_rejects(spark, folders[1]).count() == 0
    assert loaded_feed(spark, folders[0]).collect() == feed_rows(good).collect()
