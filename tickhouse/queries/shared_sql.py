"""DuckDB SQL fragments shared across queries."""

from tickhouse.schemas import STATISTICS_MEASURES

IS_PRODUCT = (
    "product_code NOT IN ('--', 'Product Settle Type') AND sub_category <> 'Sum'"
)

IS_ACTIVE = """NOT coalesce(
    isnan(traded_contracts) AND isnan(traded_contracts_month) AND isnan(traded_contracts_year)
    AND isnan(volume_eur) AND isnan(volume_eur_month) AND isnan(volume_eur_year)
    AND isnan(open_interest_prev_day) AND isnan(open_interest_eur_prev_day), false)"""

COLUMNS_NAN_AS_NULL = "* REPLACE ({})".format(
    ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in STATISTICS_MEASURES
    )
)

ACTIVE_PRODUCT_STATS = f"(SELECT {COLUMNS_NAN_AS_NULL} FROM daily_stats WHERE {IS_PRODUCT} AND {IS_ACTIVE})"

DATED_ACTIVE_PRODUCT_STATS = (
    f"(FROM {ACTIVE_PRODUCT_STATS} WHERE report_date IS NOT NULL)"
)

PRODUCTS = f"""(
    SELECT product_code, product_name, product_group, sub_category, category
    FROM daily_stats WHERE {IS_PRODUCT} GROUP BY ALL)"""

DEDUPLICATED_EVENTS = """(
    FROM trading_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY committed_at) = 1)"""

IS_NUMERIC_PRICE = r"regexp_full_match(price, ' *-?[0-9]{1,15}(\.[0-9]+)? *')"

SALES_WITH_GEOGRAPHY = (
    "(FROM sales_transactions LEFT JOIN sales_customers USING (customer_id))"
)


def utc_day(timestamp_expr: str) -> str:
    """Build SQL for a timestamp's UTC date, independent of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"
