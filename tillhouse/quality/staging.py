"""Pre-load data quality checks: file audits, column profiling, constraint enforcement and quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.feeds import AB_TEST, CHURN, FEEDS, SALES, Feed
from tillhouse.functions.text import hash_columns, is_in, to_sql_literals
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.validation import (
    VIOLATION_KINDS,
    flag_violations,
    get_invalid_rows,
    get_valid_rows,
)
from tillhouse.sources.csv_files import count_parse_errors, parse_csv_text
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables


def landing_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each landing file's record count, parse errors, load status and the file it duplicates, if any.

    Duplicates are detected by SHA-256 hash to avoid shuffling the file contents.
    """
    files = open_tables(spark, source)["landing_files"].where(
        is_in("feed", (feed.name for feed in FEEDS))
    )
    error_counts = union_all(
        count_parse_errors(
            parse_csv_text(files.where(f"feed = '{feed.name}'"), feed), "file_name"
        )
        for feed in FEEDS
    )
    file_hashes = materialize(
        files.selectExpr(
            "file_name", "feed", "arrived_at", "feed || sha2(csv_text, 256) AS content"
        )
    )
    originals = file_hashes.groupBy("content").agg(
        expr("min(struct(arrived_at, file_name)).file_name AS original")
    )
    audited = (
        join_dimension(file_hashes, originals, "content")
        .join(error_counts, "file_name", "left")
        .fillna(0)
    )
    return audited.selectExpr(
        "file_name",
        "feed",
        "records",
        "wrong_field_count",
        "too_long",
        """CASE WHEN records = 0 THEN 'empty'
                WHEN wrong_field_count + too_long > 0 THEN 'refused'
                ELSE 'accepted' END AS status""",
        "nullif(original, file_name) AS copy_of",
    )


def staging_preview(spark: SparkSession, source: Source, rows: int = 3) -> DataFrame:
    """Return up to ``rows`` arbitrary records from each staging table as JSON."""
    tables = open_tables(spark, source)
    return union_all(
        tables[feed.table]
        .limit(rows)
        .selectExpr(
            f"'{feed.table}' AS table_name",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
        )
        for feed in FEEDS
    )


def staging_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each staged column: null, empty and padded counts, exact cardinality and maximum length.

    Each table is scanned once and aggregated to value counts, from which all metrics are derived.
    """
    tables = open_tables(spark, source)
    profiles = []
    for feed in FEEDS:
        unpivoted = tables[feed.table].selectExpr(
            f"posexplode(array({', '.join(feed.columns)})) AS (position, value)"
        )
        counts = unpivoted.groupBy("position", "value").agg(expr("count(*) AS copies"))
        # Add a zero-count row per column so that empty tables still appear in the result.
        zero_counts = spark.sql(
            f"SELECT explode(sequence(0, {len(feed.columns) - 1})), string(NULL), 0L"
        )
        name = f"array({to_sql_literals(feed.columns)})[position] AS column_name"
        profiles.append(
            counts.union(zero_counts).selectExpr(
                f"'{feed.table}' AS table_name", name, "value", "copies"
            )
        )
    return (
        union_all(profiles)
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
            expr("sum(IF(value = '', copies, 0)) AS empty_count"),
            expr(
                "sum(IF(startswith(value, ' ') OR endswith(value, ' '), copies, 0)) AS padded_count"
            ),
            expr("count_if(value <> '') AS distinct_values"),
            expr("max(length(value)) AS max_length"),
        )
    )


def _duplicate_key_stats(
    staged: DataFrame, entity: str, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    keyed = staged.where(" AND ".join(f"{key} <> ''" for key in keys))
    key_stats = (
        keyed.selectExpr(*keys, f"{hash_columns(compare_cols)} AS content")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS copies"),
            expr("min(content) <> max(content) AS conflicting"),
        )
    )
    return key_stats.selectExpr(
        f"'{entity}' AS entity",
        "count(*) AS distinct_keys",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "count_if(conflicting) AS conflicting_keys",
    )


def staged_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate and conflicting keys among staged orders, customers, exposures and products."""
    tables = open_tables(spark, source)
    return union_all(
        [
            _duplicate_key_stats(
                tables[SALES.table], "order", ["order_id"], SALES.columns
            ),
            _duplicate_key_stats(
                tables[CHURN.table], "customer", ["customer_id"], CHURN.columns
            ),
            _duplicate_key_stats(
                tables[AB_TEST.table],
                "exposure",
                ["user_id", "experiment_name"],
                AB_TEST.columns,
            ),
            _duplicate_key_stats(
                tables[SALES.table],
                "product",
                ["product_id"],
                ["category", "product_name"],
            ),
        ]
    )


def quarantine_staged_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Split staged sales into typed ``valid_sales`` and raw ``quarantine_sales``.

    Every staged row goes to exactly one table. Returns the ids, load time and failed columns of quarantined rows.
    """
    staged = open_tables(spark, source)[SALES.table]
    store = TableStore(spark, target)
    store.replace_all(
        {
            "valid_sales": get_valid_rows(staged, SALES),
            SALES.quarantine: get_invalid_rows(staged, SALES),
        }
    )
    store.publish()
    return store.read(SALES.quarantine).selectExpr(
        "order_id", "customer_id", "loaded_at", "failed_columns"
    )


def _row_violations(staged: DataFrame, feed: Feed) -> DataFrame:
    counts_sql = ", ".join(
        f"('{kind}' AS kind, count_if({kind}) AS violations)"
        for kind in VIOLATION_KINDS
    )
    violation_counts = flag_violations(staged, feed).selectExpr(
        f"array({counts_sql}) AS kinds"
    )
    return violation_counts.selectExpr(f"'{feed.table}' AS table_name", "inline(kinds)")


def constraint_violations(tables: Tables) -> DataFrame:
    """Count violating rows per staging table and constraint type."""
    key_counts = (
        tables[CHURN.table]
        .where("customer_id <> ''")
        .groupBy("customer_id", "loaded_at")
        .count()
    )
    key_violations = key_counts.where("count > 1").selectExpr(
        f"'{CHURN.table}' AS table_name",
        "'primary_key' AS kind",
        "coalesce(sum(count), 0) AS violations",
    )
    return union_all(
        [*(_row_violations(tables[feed.table], feed) for feed in FEEDS), key_violations]
    )


def enforce_load_constraints(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Reject the whole batch on any constraint violation, as a strict alternative to quarantine.

    The report is always written to ``<target>/report``. A batch with no violations is published to
    ``<target>/admitted`` for loading; otherwise that store is left unchanged.
    """
    tables = open_tables(spark, source)
    root = TableStore(spark, target).root
    violations = materialize(constraint_violations(tables))
    load_allowed = violations.where("violations > 0").isEmpty()

    report_store = TableStore(spark, f"{root}/report")
    report = report_store.replace(
        "violations", violations.selectExpr("*", f"{load_allowed} AS load_allowed")
    )
    report_store.publish()
    if load_allowed:
        admitted_store = TableStore(spark, f"{root}/admitted")
        admitted_store.replace_all({feed.table: tables[feed.table] for feed in FEEDS})
        admitted_store.publish()
    return report
