"""Plan shape: the extract reaches the scan and stays in one stage."""

from quarry.plans import ledger_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_extract_prunes_and_pushes(spark, sf001):
    df = ledger_jobs.extract_day_stamped(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts)" in plan
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp_ntz,user_id:bigint,event_type:string,value:double>" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_stored_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(ledger_jobs.extract_day(spark, sf001))
    assert "EqualTo(booked_day,2024-02-14)" in plan
    assert "ReadSchema: struct<entry_id:bigint,account_code:string,booked_day:date>" in plan
    assert "Exchange" not in plan


def test_dev_cap_is_a_top_k(spark, sf001):
    plan = _plan(ledger_jobs.dev_limit(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_user_functions_stay_in_sql(spark, sf001):
    plan = _plan(ledger_jobs.select_list_user_function(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_country_max_and_entries_equal_the_subqueries_on_edge_rows(spark):
    # Made-up accounts and ledger rows: codes that differ only in case or a trailing space, an empty
    # and a null country, null limits, a country with no limit, and a repeated account row.
    accounts = spark.createDataFrame(
        [
            ("A1", "sg", 10.0), ("a1", "SG", 30.0), ("A1 ", "sg", None), ("B2", "", 5.0), ("C3", "", None),
            ("D4", None, 99.0), ("E5", "fr", None), ("A1", "sg", 10.0),
        ],
        "account_code string, country_code string, credit_limit double",
    )
    ledger = spark.createDataFrame(
        [("A1", 1), ("A1", 2), ("A1", 3), ("a1", 4), ("D4", 5), (None, 6)], "account_code string, entry_id int"
    )
    got = ledger_jobs.with_country_max_and_entries(accounts, ledger)
    accounts.createOrReplaceTempView("acct_t")
    ledger.createOrReplaceTempView("ledger_t")
    want = spark.sql(
        "SELECT account_code, credit_limit, "
        "(SELECT max(a2.credit_limit) FROM acct_t a2 WHERE a2.country_code = a.country_code) country_max, "
        "EXISTS (SELECT 1 FROM ledger_t l WHERE l.account_code = a.account_code) has_entries FROM acct_t a"
    )
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    rows = {(r["account_code"], r["credit_limit"]): (r["country_max"], r["has_entries"]) for r in got.collect()}
    assert rows[("A1 ", None)] == (10.0, False) and rows[("a1", 30.0)] == (30.0, True)
    assert rows[("C3", None)] == (5.0, False) and rows[("D4", 99.0)] == (None, True)
    assert rows[("E5", None)] == (None, False)
    assert got.count() == 8
    spark.catalog.dropTempView("acct_t")
    spark.catalog.dropTempView("ledger_t")
