"""Tests for the market queries, using synthetic quotes and hand-computed results."""

from datetime import date, datetime

from tallyloom.plans.market import jobs, queries
from tests.support import assert_rows, write_table


def march_date(day):
    return date(2025, 3, day)


def write_quotes(root, quotes):
    """Write (day, kind, symbol, fields) quotes; same-day quotes share a timestamp, so only ids order them."""
    records = [
        {
            "quote_id": i,
            "quoted_at": datetime(2025, 3, day),
            "kind": kind,
            "symbol": symbol,
        }
        | fields
        for i, (day, kind, symbol, fields) in enumerate(quotes)
    ]
    return write_table(root, "market_quotes", records + records[:2])


def index(day, symbol, price, **fields):
    return day, "index", symbol, {"price": price, "prev_close": "100", **fields}


def make_sector_quote(day, symbol, change_pct, **fields):
    return day, "sector", symbol, {"sector_pct": change_pct, **fields}


def make_stock_quotes(day, prices):
    stock_fields = [{"price": price, "prev_close": "10"} for price in prices]
    return [(day, "stock", f"stk{i}", fields) for i, fields in enumerate(stock_fields)]


def test_index_moves_warn_at_two_percent_and_alert_at_four(spark, tmp_path):
    prices = {
        "idx01": "101.99",
        "idx02": "102",
        "idx03": "96.01",
        "idx04": "96",
        "idx06": "50",
    }
    root = write_quotes(
        tmp_path, [index(3, symbol, price) for symbol, price in prices.items()]
    )
    moves_df = queries.daily_index_moves(spark, root).select(
        "symbol", "change_pct", "alert_level"
    )
    assert_rows(
        moves_df,
        ("idx01", 1.99, None),
        ("idx02", 2.0, "warning"),
        ("idx03", -3.99, "warning"),
        ("idx04", -4.0, "alert"),
    )
    assert_rows(
        queries.market_anomaly_events(spark, root).drop("message"),
        (march_date(3), 1, "index_move", "idx04", "alert", -4.0, 2.0),
        (march_date(3), 2, "index_move", "idx02", "warning", 2.0, 2.0),
        (march_date(3), 3, "index_move", "idx03", "warning", -3.99, 2.0),
    )


def test_breadth_is_extreme_only_above_85_percent(spark, tmp_path):
    quotes = make_stock_quotes(3, ["11"] * 17 + ["9"] * 3) + make_stock_quotes(
        4, ["9"] * 6 + ["--", "", None]
    )
    root = write_quotes(
        tmp_path, quotes + make_stock_quotes(5, ["9"]) + make_stock_quotes(5, ["11"])
    )
    assert_rows(
        queries.market_breadth_daily(spark, root),
        (march_date(3), 17, 3, 0, 20, 5.67, 85.0, 15.0),
        (march_date(4), 0, 6, 1, 7, 0.0, 0.0, 600 / 7),
        (march_date(5), 1, 0, 0, 1, 0.0, 100.0, 0.0),
    )
    assert_rows(
        queries.market_anomaly_events(spark, root).drop("message"),
        (march_date(4), 1, "breadth_extreme", None, "alert", 0.857, 0.85),
        (march_date(5), 1, "breadth_extreme", None, "warning", 1.0, 0.85),
    )


def test_sector_ranks(spark, tmp_path):
    quotes = [
        make_sector_quote(3, "b", "1.005"),
        make_sector_quote(3, "a", "1.01"),
        make_sector_quote(3, "c", "-2.675"),
    ]
    root = write_quotes(
        tmp_path,
        [*quotes, make_sector_quote(3, "a", "--"), make_sector_quote(4, "a", "0")],
    )
    assert_rows(
        queries.sector_leaders_laggards(spark, root, n=2),
        (march_date(3), "bottom", 1, "c", -2.68, 3),
        (march_date(3), "bottom", 2, "b", 1.01, 2),
        (march_date(3), "top", 1, "a", 1.01, 1),
        (march_date(3), "top", 2, "b", 1.01, 2),
        (march_date(4), "top", 1, "a", 0.0, 1),
    )


def test_price_history_and_rebased_series(spark, tmp_path):
    quotes = [
        index(3, "idx01", "8"),
        *[index(4, "idx01", price) for price in ("10", "15", "7")],
    ]
    quotes += [
        index(4, "idx01", "12", volume="5"),
        index(4, "idx01", "0"),
        index(4, "idx02", "3"),
    ]
    root = write_quotes(tmp_path, quotes)
    assert_rows(
        queries.daily_price_history(spark, root, days=1),
        ("idx01", march_date(4), 10.0, 15.0, 7.0, 12.0, 5.0, 20.0, 50.0),
        ("idx02", march_date(4), 3.0, 3.0, 3.0, 3.0, 0.0, 0.0, None),
    )
    rebased_df = queries.index_rebased_series(spark, root)
    assert_rows(
        rebased_df,
        (march_date(3), 0.0, *[None] * 4),
        (march_date(4), 50.0, *[None] * 4),
    )


def test_turnover_spike_must_exceed_twice_prior_five_day_average(spark, tmp_path):
    amounts_by_symbol = {
        "a": "0 5 10 15 20 21",
        "b": "0 5 10 15 20 20",
        "c": "1 1 1 1 -- 99",
    }
    quotes = [
        (3 + 2 * i, "stock", symbol, {"amount": amount})
        for symbol, amounts in amounts_by_symbol.items()
        for i, amount in enumerate(amounts.split())
    ]
    spikes_df = queries.turnover_spikes(spark, write_quotes(tmp_path, quotes))
    assert_rows(spikes_df, ("a", march_date(13), 21.0, 10.0, 2.1))


def test_market_overview(spark, tmp_path):
    root = write_quotes(
        tmp_path,
        [
            index(3, "idx01", "104"),
            *make_stock_quotes(3, ["11"]),
            make_sector_quote(4, "a", "1"),
        ],
    )
    events = (
        ("index_move", "idx01", "alert", 4.0),
        ("breadth_extreme", None, "warning", 1.0),
    )
    assert_rows(
        jobs.market_overview_document(spark, root),
        (march_date(3), (("idx01", 104.0, 4.0),), (), (1, 0, 0, 1), events, 1, 1),
        (march_date(4), (), (("top", "a", 1.0),), None, (), 0, 0),
    )


def test_missing_name_does_not_overwrite_latest_symbol_name(
    spark, tmp_path, output_dir
):
    names = [(3, "Z old"), (4, "Z older id"), (4, "New "), (5, ""), (6, None)]
    quotes = [index(day, "idx01", "101", symbol_name=name) for day, name in names]
    quotes += [
        make_sector_quote(3, "idx01", "1", symbol_name="Namesake"),
        make_sector_quote(3, "bare", "2"),
    ]
    assert_rows(
        jobs.market_symbol_names(
            spark, write_quotes(tmp_path, quotes), output_dir=output_dir
        ),
        ("index", "idx01", "New ", datetime(2025, 3, 4)),
        ("sector", "bare", "bare", None),
        ("sector", "idx01", "Namesake", datetime(2025, 3, 3)),
    )
    indexes_df = spark.read.parquet(f"{output_dir}/named_indexes")
    assert_rows(indexes_df.select("symbol_name", "change_pct"), ("New ", 1.0))
    sectors_df = spark.read.parquet(f"{output_dir}/named_sector_ranks")
    assert_rows(
        sectors_df.select("position", "symbol_name"), (1, "bare"), (2, "Namesake")
    )
