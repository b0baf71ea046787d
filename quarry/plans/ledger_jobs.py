"""Ready-to-run extracts over a folder of warehouse tables.

Each function takes a session and the folder holding the tables
(``src_ledger``, ``src_accounts``, ``events``, ``nation`` and the rest, one
``<name>.parquet`` dataset each) and returns the extract as a lazy
``DataFrame``.  They are the everyday cases of the extract query: the three
daily predicates, full extracts, the development cap, and select lists that
use Spark SQL's string, date, math, conditional, list, struct, JSON, star,
distinct, aggregate, window, subquery and user-function features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from quarry.functions.runs import RunContext
from quarry.operators.extract import extract_frame
from quarry.operators.ranking import rank_within_key
from quarry.sources.tables import FolderSource
from quarry.spec import SourceSpec, TableSpec

LEDGER_RUN = "2024-02-15T02:30:00.000000"
EVENTS_RUN = "2024-01-16T02:30:00.000000"


def extract_select(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns_query: str,
    rundate: str = LEDGER_RUN,
    *,
    extract_type: str = "full",
    date_type: str | None = None,
    date_column: str | None = None,
    environment: str = "prod",
    order_key=None,
    schema_mode: str = "typed",
    header: tuple[str, ...] = (),
) -> DataFrame:
    """One extract of ``table`` in ``data_dir`` with the given settings."""
    tables = FolderSource(data_dir)
    tables.register_views(spark)
    source = SourceSpec(
        spec_id=0, source_name="adhoc", project="adhoc", dataset="adhoc",
        environment=environment, extract_type=extract_type, date_type=date_type,
    )
    entry = TableSpec(0, 1, table, columns_query, tuple(header), date_column)
    return extract_frame(
        spark, tables.table(spark, table), source, entry, RunContext.of(rundate),
        order_key=order_key, schema_mode=schema_mode,
    )


def extract_day_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's events, stamped: one day of ``events`` for the run of 2024-01-16 02:30."""
    return extract_select(
        spark, data_dir, "events", "cast(event_id as string) event_id, user_id, event_type, value, ts",
        EVENTS_RUN, extract_type="daily", date_type="equal", date_column="DATE(ts)",
    )


def project_select_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick, rename and compute ledger columns from one select-list string."""
    return extract_select(
        spark, data_dir, "src_ledger",
        "cast(entry_id as string) entry_id, upper(account_code) acct, "
        "regexp_extract(memo, '([a-z]{2})', 1) m2, length(memo) memo_len, to_date(booked_at) bday",
    ).drop("load_date")


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """``nation`` with the run argument appended verbatim as ``load_date``."""
    return extract_select(spark, data_dir, "nation", "*", "2024-01-16T02:30:00+08:00")


def conform_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger columns in the declared all-string schema, header order, ``load_date`` last."""
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, booked_at, amount, rate, is_void, booked_day, payload, tags, attrs",
        schema_mode="string",
        header=("amount", "entry_id", "booked_day", "booked_at", "rate", "is_void", "payload", "tags", "attrs"),
    )


def extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row, null dates included."""
    return extract_select(spark, data_dir, "src_ledger", "entry_id, account_code, booked_at")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of the cut-off day by the stored ``booked_day``, which the projection drops."""
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, account_code",
        extract_type="daily", date_type="equal", date_column="booked_day",
    )


def extract_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows booked strictly before the cut-off day."""
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, booked_at",
        extract_type="daily", date_type="less_than", date_column="DATE(booked_at)",
    )


def extract_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows booked on or after the cut-off day, with no upper bound."""
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, booked_at",
        extract_type="daily", date_type="bigger_equal", date_column="DATE(booked_at)",
    )


def dev_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dev extract: the 100 ledger rows with the smallest ``entry_id``."""
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, account_code, amount",
        environment="dev", order_key="entry_id",
    )


def extract_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: rows each extract mode would deliver, for two date expressions.

    One scan and one aggregation computes every count of both expressions.
    """
    cutoff = RunContext.of(LEDGER_RUN).cutoff
    src = spark.read.parquet(f"{data_dir}/src_ledger.parquet")
    exprs = ["DATE(booked_at)", "booked_day"]
    aggs = []
    for i, e in enumerate(exprs):
        d = F.expr(e)
        c = F.lit(cutoff)
        aggs += [
            F.count(F.when(d == c, 1)).alias(f"eq{i}"),
            F.count(F.when(d < c, 1)).alias(f"lt{i}"),
            F.count(F.when(d >= c, 1)).alias(f"ge{i}"),
            F.count(F.when(d.isNull(), 1)).alias(f"nl{i}"),
        ]
    row = src.agg(F.count(F.lit(1)).alias("full"), *aggs)
    per_expr = [
        row.select(
            F.lit(e).alias("date_column"), "full",
            F.col(f"eq{i}").alias("equal"), F.col(f"lt{i}").alias("less_than"),
            F.col(f"ge{i}").alias("bigger_equal"), F.col(f"nl{i}").alias("null_dates"),
        )
        for i, e in enumerate(exprs)
    ]
    out = per_expr[0]
    for p in per_expr[1:]:
        out = out.unionByName(p)
    return out


# --- select lists -----------------------------------------------------------

def select_list_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_accounts",
        "account_code, upper(account_name) name_upper, substr(account_code, 1, 4) prefix, "
        "concat(account_code, ':', country_code) code_country, length(account_name) name_len, "
        "regexp_extract(account_name, '([0-9]{2})', 1) two_digits",
    )


def select_list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, year(booked_at) booked_year, trunc(booked_day, 'MM') month_start, "
        "date_add(booked_day, 7) week_later, date_format(booked_at, 'yyyy-MM-dd HH:mm') booked_minute",
    )


def select_list_math(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, abs(amount) abs_amount, floor(amount) amount_floor, mod(quantity, 7) qty_mod7, "
        "cast(amount / 3 as decimal(12,2)) third",
    )


def select_list_conditionals(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, CASE WHEN amount < 0 THEN 'credit' WHEN amount > 0 THEN 'debit' ELSE 'zero' END side, "
        "coalesce(memo, '') memo_or_empty, nullif(quantity, 1) qty_not_one, "
        "try_cast(substr(account_code, 6) as int) acct_no",
    )


def select_list_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, size(tags) n_tags, try_element_at(tags, 1) first_tag, array_contains(tags, 'refund') has_refund",
    )


def select_list_structs_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, attrs.channel channel, named_struct('a', amount, 'q', quantity).q q, "
        "try_element_at(map('web', 1, 'api', 2), attrs.channel) chan_code",
    )


def select_list_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "entry_id, get_json_object(props, '$.k') k_text, get_json_object(props, '$.src') src, "
        "get_json_object(props, '$.ok') ok_text",
    )


def select_list_star_except(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(spark, data_dir, "src_ledger", "* EXCEPT (payload, props)")


def select_list_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(spark, data_dir, "src_accounts", "DISTINCT status")


def select_list_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "count(*) n_rows, count(DISTINCT account_code) n_accounts, max(booked_at) last_booked, sum(amount) total",
    )


def select_list_approx_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_select(
        spark, data_dir, "src_ledger",
        "approx_count_distinct(account_code, 0.01) n_accounts, percentile_approx(amount, 0.5) median_amount",
    )


def select_list_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ledger extract with per-account arrival rank, previous amount and three-row moving count.

    The columns of the select list
    ``entry_id, account_code, row_number() OVER w rn, lag(amount) OVER w prev_amount,
    count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) n3`` with
    ``w = (PARTITION BY account_code ORDER BY loaded_at, entry_id)``.  Spark
    runs such a select list with all rows of an account in one task, and one
    account holds a tenth of the rows, so the columns come from
    :func:`rank_within_key`, which cuts a hot account over many tasks: the
    rank and the previous amount directly, the moving count as the smaller
    of the rank and 3 (the rows a three-row frame ending at the row holds).
    """
    src = spark.read.parquet(f"{data_dir}/src_ledger.parquet").select("entry_id", "account_code", "amount", "loaded_at")
    ranked = rank_within_key(spark, src, "account_code", ["loaded_at", "entry_id"], rank_col="rn", previous=["amount"])
    return ranked.select(
        "entry_id", "account_code", "rn", "prev_amount",
        F.least(F.col("rn"), F.lit(3)).cast("bigint").alias("n3"),
        F.lit(LEDGER_RUN).alias("load_date"),
    )


# Per-country tables up to this many rows are broadcast to the accounts.
BROADCAST_GROUPS_MAX = 1_000_000


def select_list_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full accounts extract with the largest limit of the account's country and whether it has entries.

    The columns of the select list
    ``account_code, credit_limit, (SELECT max(a2.credit_limit) FROM src_accounts a2
    WHERE a2.country_code = src_accounts.country_code) country_max,
    EXISTS (SELECT 1 FROM src_ledger l WHERE l.account_code = src_accounts.account_code) has_entries``.
    Spark plans that EXISTS as a join against every ledger row, and one
    account holds a tenth of them, so at scale they would all meet in one
    task.  The job joins reduced sides instead: the distinct ledger account
    codes (map-side partial aggregation leaves at most one row per task and
    code) and the largest limit per country, broadcast when counted small,
    since one country may hold many accounts.  Codes and countries match
    exactly; a null country has no maximum.
    """
    accounts = spark.read.parquet(f"{data_dir}/src_accounts.parquet")
    ledger = spark.read.parquet(f"{data_dir}/src_ledger.parquet")
    return with_country_max_and_entries(accounts, ledger).select(
        "*", F.lit(LEDGER_RUN).alias("load_date")
    )


def with_country_max_and_entries(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """``account_code, credit_limit, country_max, has_entries`` for every account row.

    ``country_max`` is the largest non-null ``credit_limit`` of the accounts
    with exactly the same non-null ``country_code``; ``has_entries`` whether
    some ledger row has exactly the account's code.  Repeated account rows
    are kept.
    """
    codes = ledger.select("account_code").distinct().withColumn("has_entries", F.lit(True))
    countries = accounts.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.max("credit_limit").alias("country_max")
    )
    if countries.count() <= BROADCAST_GROUPS_MAX:
        countries = F.broadcast(countries)
    out = accounts.join(countries, "country_code", "left").join(codes, "account_code", "left")
    return out.select(
        "account_code", "credit_limit", "country_max",
        F.coalesce(F.col("has_entries"), F.lit(False)).alias("has_entries"),
    )


def register_ledger_functions(spark: SparkSession) -> None:
    """User functions for select lists and date expressions.

    ``norm_code(s)``: ``s`` trimmed and upper-cased.  ``norm_day(t)``: the
    calendar date of ``t``.  Both are SQL functions, so they stay inside
    Spark's generated code and the date predicate still reaches the scan.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION norm_code(s STRING) RETURNS STRING RETURN upper(trim(s))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION norm_day(t TIMESTAMP_NTZ) RETURNS DATE RETURN to_date(t)")


def select_list_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    register_ledger_functions(spark)
    return extract_select(
        spark, data_dir, "src_ledger", "entry_id, norm_code(account_code) acct",
        extract_type="daily", date_type="equal", date_column="norm_day(booked_at)",
    )


def extract_with_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ledger extract with each entry's position and count within its account.

    The account key is skewed (one account holds a tenth of the rows), so
    the ranking is computed by :func:`rank_within_key`, which spreads a hot
    account over many tasks, instead of a window that would put the whole
    account into one task.
    """
    src = spark.read.parquet(f"{data_dir}/src_ledger.parquet").select("entry_id", "account_code", "booked_at")
    return rank_within_key(spark, src, "account_code", ["booked_at", "entry_id"], rank_col="rn", count_col="n_acct")


# --- scalar rules over whole columns ---------------------------------------

def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account columns rendered as extract text; nulls stay null."""
    a = spark.read.parquet(f"{data_dir}/src_accounts.parquet")
    return a.select(
        "account_code",
        F.col("credit_limit").cast(StringType()).alias("credit_limit"),
        F.col("opened_on").cast(StringType()).alias("opened_on"),
        F.col("updated_at").cast(StringType()).alias("updated_at"),
    )


def date_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of each ledger ``booked_at``, with no time-zone shift."""
    l = spark.read.parquet(f"{data_dir}/src_ledger.parquet")
    return l.select("entry_id", "booked_at", F.to_date("booked_at").cast(DateType()).alias("day"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``wh-fin-prod.ledger.src_accounts`` resolved through the data folder."""
    from quarry.sources.tables import scan_table as resolve

    return resolve(spark, FolderSource(data_dir, ("wh-fin-prod.ledger",)), "wh-fin-prod", "ledger", "src_accounts")


# --- the same results stated in plain SQL (DuckDB dialect) -------------------
# Each statement reads the tables as views named after them and returns what
# the function of the same name returns; tests compare the two.  DuckDB maps
# 'ß' to 'ẞ' in upper(); full case mapping, as Spark does, gives 'SS'.

EXTRACT_DAY_STAMPED_SQL = """
SELECT CAST(event_id AS VARCHAR) AS event_id, user_id, event_type, value, ts,
       '2024-01-16T02:30:00.000000' AS load_date
FROM events WHERE CAST(ts AS DATE) = DATE '2024-01-15'
"""

PROJECT_SELECT_LIST_SQL = """
SELECT CAST(entry_id AS VARCHAR) AS entry_id, upper(account_code) AS acct,
       regexp_extract(memo, '([a-z]{2})', 1) AS m2, CAST(length(memo) AS INTEGER) AS memo_len,
       CAST(booked_at AS DATE) AS bday
FROM src_ledger
"""

STAMP_LOAD_DATE_SQL = "SELECT *, '2024-01-16T02:30:00+08:00' AS load_date FROM nation"

EXTRACT_FULL_SQL = """
SELECT entry_id, account_code, booked_at, '2024-02-15T02:30:00.000000' AS load_date FROM src_ledger
"""

EXTRACT_DAY_SQL = """
SELECT entry_id, account_code, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger WHERE booked_day = DATE '2024-02-14'
"""

EXTRACT_BEFORE_SQL = """
SELECT entry_id, booked_at, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger WHERE CAST(booked_at AS DATE) < DATE '2024-02-14'
"""

EXTRACT_SINCE_SQL = """
SELECT entry_id, booked_at, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger WHERE CAST(booked_at AS DATE) >= DATE '2024-02-14'
"""

EXTRACT_MODE_COUNTS_SQL = """
SELECT 'DATE(booked_at)' AS date_column, count(*) AS "full",
       count(*) FILTER (WHERE CAST(booked_at AS DATE) = DATE '2024-02-14') AS equal,
       count(*) FILTER (WHERE CAST(booked_at AS DATE) < DATE '2024-02-14') AS less_than,
       count(*) FILTER (WHERE CAST(booked_at AS DATE) >= DATE '2024-02-14') AS bigger_equal,
       count(*) FILTER (WHERE booked_at IS NULL) AS null_dates
FROM src_ledger
UNION ALL
SELECT 'booked_day', count(*),
       count(*) FILTER (WHERE booked_day = DATE '2024-02-14'),
       count(*) FILTER (WHERE booked_day < DATE '2024-02-14'),
       count(*) FILTER (WHERE booked_day >= DATE '2024-02-14'),
       count(*) FILTER (WHERE booked_day IS NULL)
FROM src_ledger
"""

SELECT_LIST_STRINGS_SQL = """
SELECT account_code, replace(upper(account_name), 'ẞ', 'SS') AS name_upper, substr(account_code, 1, 4) AS prefix,
       CASE WHEN country_code IS NOT NULL THEN account_code || ':' || country_code END AS code_country,
       CAST(length(account_name) AS INTEGER) AS name_len,
       regexp_extract(account_name, '([0-9]{2})', 1) AS two_digits,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_accounts
"""

SELECT_LIST_DATES_SQL = """
SELECT entry_id, CAST(year(booked_at) AS INTEGER) AS booked_year,
       CAST(date_trunc('month', booked_day) AS DATE) AS month_start,
       booked_day + 7 AS week_later, strftime(booked_at, '%Y-%m-%d %H:%M') AS booked_minute,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_CONDITIONALS_SQL = """
SELECT entry_id,
       CASE WHEN amount < 0 THEN 'credit' WHEN amount > 0 THEN 'debit' ELSE 'zero' END AS side,
       coalesce(memo, '') AS memo_or_empty, nullif(quantity, 1) AS qty_not_one,
       TRY_CAST(trim(substr(account_code, 6)) AS INTEGER) AS acct_no,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_ARRAYS_SQL = """
SELECT entry_id, CAST(len(tags) AS INTEGER) AS n_tags, tags[1] AS first_tag,
       CASE WHEN tags IS NULL THEN NULL
            WHEN list_contains(tags, 'refund') THEN true
            WHEN len(list_filter(tags, lambda x: x IS NULL)) > 0 THEN NULL
            ELSE false END AS has_refund,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_STRUCTS_MAPS_SQL = """
SELECT entry_id, attrs.channel AS channel, quantity AS q,
       CASE attrs.channel WHEN 'web' THEN 1 WHEN 'api' THEN 2 END AS chan_code,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_JSON_SQL = """
SELECT entry_id,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS k_text,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.src') END AS src,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.ok') END AS ok_text,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_STAR_EXCEPT_SQL = """
SELECT * EXCLUDE (payload, props), '2024-02-15T02:30:00.000000' AS load_date FROM src_ledger
"""

SELECT_LIST_DISTINCT_SQL = """
SELECT DISTINCT status, '2024-02-15T02:30:00.000000' AS load_date FROM src_accounts
"""

SELECT_LIST_AGGREGATE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT account_code) AS n_accounts, max(booked_at) AS last_booked,
       sum(amount) AS total, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""

SELECT_LIST_WINDOW_SQL = """
SELECT entry_id, account_code,
       CAST(row_number() OVER w AS INTEGER) AS rn,
       lag(amount) OVER w AS prev_amount,
       count(*) OVER (PARTITION BY account_code ORDER BY loaded_at, entry_id
                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
WINDOW w AS (PARTITION BY account_code ORDER BY loaded_at, entry_id)
"""

SELECT_LIST_SUBQUERIES_SQL = """
SELECT a.account_code, a.credit_limit,
       (SELECT max(a2.credit_limit) FROM src_accounts a2 WHERE a2.country_code = a.country_code) AS country_max,
       EXISTS (SELECT 1 FROM src_ledger l WHERE l.account_code = a.account_code) AS has_entries,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_accounts a
"""

SELECT_LIST_USER_FUNCTION_SQL = """
SELECT entry_id, upper(trim(account_code)) AS acct, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger WHERE CAST(booked_at AS DATE) = DATE '2024-02-14'
"""

DATE_OF_TIMESTAMP_SQL = "SELECT entry_id, booked_at, CAST(booked_at AS DATE) AS day FROM src_ledger"

SCAN_TABLE_SQL = "SELECT * FROM src_accounts"

# Rows tied on both order columns are equal in every output column, so the
# numbering is exact as a multiset of rows.
EXTRACT_WITH_WINDOW_SQL = """
SELECT entry_id, account_code, booked_at,
       CAST(row_number() OVER (PARTITION BY account_code ORDER BY booked_at NULLS FIRST, entry_id NULLS FIRST) AS INTEGER) AS rn,
       count(*) OVER (PARTITION BY account_code) AS n_acct
FROM src_ledger
"""

# DuckDB divides decimals in floating point; a third of a whole number of
# cents never lies on a half cent, so rounding to cents still agrees.
SELECT_LIST_MATH_SQL = """
SELECT entry_id, abs(amount) AS abs_amount, floor(amount) AS amount_floor, quantity % 7 AS qty_mod7,
       CAST(amount / 3 AS DECIMAL(12,2)) AS third, '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
"""
