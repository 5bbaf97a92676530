"""Account erasure against a plain decision per row, and a second run on its own copies."""

from collections import Counter

from clickpath.plans.erasure import ACCOUNT_COLUMNS, erase_accounts
from clickpath.plans import journey_jobs
from clickpath.sources.schemas import RAW_TABLES


def plain(tables, requested):
    """Rows of each table that stay."""
    export = [r for r in tables["identity_export"] if r.id in requested]
    devices = {r.anonymous_id for r in export} - {None}
    emails = {r.email.strip().lower() for r in export if r.email} - {""}
    kept = {}
    for name, rows in tables.items():
        kept[name] = []
        for r in rows:
            account = next((r[c] for c in ACCOUNT_COLUMNS.get(name, ["user_id"]) if r[c] is not None), None)
            email = r.asDict().get("context_traits_email")
            tied = account is None and (r.anonymous_id in devices or (email or "").strip().lower() in emails)
            if account not in requested and not tied:
                kept[name].append(r)
    return kept


def test_erases_exactly_the_rows_of_requested_accounts(spark, odd, tmp_path):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet").collect() for name in RAW_TABLES}
    requested = {r.id for r in tables["identity_export"] if r.id and r.id[-1].isdigit()}
    kept = plain(tables, requested)
    assert all(0 < len(kept[name]) < len(tables[name]) for name in ("page_views", "identity_export"))

    ids = spark.createDataFrame([(i,) for i in sorted(requested)] * 2 + [(None,)], "id string")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = erase_accounts(spark, odd, ids, first)
    assert {tuple(r) for r in report.collect()} == {(n, len(tables[n]), len(tables[n]) - len(kept[n]), len(kept[n])) for n in tables}
    for name in RAW_TABLES:
        copy = spark.read.parquet(f"{first}/{name}.parquet")
        assert copy.columns == list(tables[name][0].asDict())
        assert Counter(map(str, copy.collect())) == Counter(map(str, kept[name]))
    journey = spark.read.parquet(f"{first}/user_journey.parquet")
    assert sorted(map(str, journey.collect())) == sorted(map(str, journey_jobs.build_user_journey(spark, first).collect()))
    assert {r.rows_erased for r in erase_accounts(spark, first, ids, second).collect()} == {0}


def test_rows_of_others_and_of_nobody_stay(spark, tmp_path):
    """Rows made up for the test: a shared device, a shared mailbox, and ids that only look alike."""
    view = lambda id, **values: ("page_views", {"id": id, **values})
    data = [
        ("identity_export", {"id": "gone", "anonymous_id": "d1", "email": "Me@x.org "}),
        ("identity_export", {"id": "stays", "anonymous_id": "d1", "email": "other@x.org"}),
        view("own", user_id="gone"), view("device", anonymous_id="d1"), view("email", context_traits_email=" ME@X.org"),
        view("shared device", user_id="stays", anonymous_id="d1"), view("other case", user_id="GONE"),
        view("nobody", context_traits_email=" "), view("blank"),
        ("link_creations", {"link": "a", "context_traits_id": "gone"}),
        ("link_creations", {"link": "b", "user_id": "stays", "context_traits_id": "gone"}),
    ]
    for name, schema in RAW_TABLES.items():
        rows = [tuple(values.get(f.name) for f in schema.fields) for table, values in data if table == name]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    out = str(tmp_path / "out")
    erase_accounts(spark, str(tmp_path / "in"), spark.createDataFrame([("gone",)], "id string"), out)
    assert {r.id for r in spark.read.parquet(f"{out}/page_views.parquet").collect()} == {"shared device", "other case", "nobody", "blank"}
    assert [r.link for r in spark.read.parquet(f"{out}/link_creations.parquet").collect()] == ["b"]
