"""Symbol universes from the listing file and the sector map: cleaning, exchange and sector screens,
search and display labels. Listings and sector maps are dimension tables (one row per symbol)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.operators.bars import latest_bars, simple_return


def first_listing(listings: DataFrame) -> DataFrame:
    """One row per cleaned symbol: the listing with the smallest listing_id."""
    l = listings.withColumn("symbol", clean_symbol("symbol"))
    rest = [c for c in l.columns if c != "symbol"]
    return l.groupBy("symbol").agg(F.min_by(F.struct(*rest), "listing_id").alias("_f")).select("symbol", "_f.*")


def listing_clean(listings: DataFrame, status: str = "Active") -> DataFrame:
    """Trimmed upper-case symbols, rows whose status matches ignoring case, then the first row per
    symbol by listing_id; a missing name becomes empty text."""
    l = listings.filter(F.lower("status") == status.lower())
    f = first_listing(l)
    return f.select("symbol", F.coalesce("name", F.lit("")).alias("name"), "exchange", "asset_type", "ipo_date", "status")


def exchange_match(exchange_col: Column, listings: DataFrame, exchange: str) -> Column:
    """Exact match ignoring case; if no row of ``listings`` matches exactly, a substring match
    ignoring case. An empty ``exchange`` matches nothing and NULL never matches."""
    if not exchange:
        return F.lit(False)
    e = exchange.lower()
    any_exact = listings.select(F.coalesce(F.max((F.lower("exchange") == e).cast("int")), F.lit(0))).scalar()
    exact = F.lower(exchange_col) == e
    sub = F.lower(exchange_col).contains(e)
    return F.coalesce(F.when(any_exact == 1, exact).otherwise(sub), F.lit(False))


def exchange_filter(listings: DataFrame, exchange: str) -> DataFrame:
    return listings.filter(exchange_match(F.col("exchange"), listings, exchange))


def listing_search(listings: DataFrame, q: str) -> DataFrame:
    """Listings whose symbol or name contains ``q`` as plain text, ignoring case."""
    t = q.lower()
    hit = F.lower("symbol").contains(t) | F.coalesce(F.lower("name").contains(t), F.lit(False))
    return listings.filter(hit)


def sector_symbols(sector_map: DataFrame, sector: str) -> DataFrame:
    """Cleaned symbols whose trimmed sector equals ``sector`` ignoring case."""
    s = sector_map.filter(F.lower(F.trim("sector")) == sector.strip().lower())
    return s.select(clean_symbol("symbol").alias("_sym")).distinct()


def sector_universe(listings: DataFrame, sector_map: DataFrame, sector: str) -> DataFrame:
    """Listings whose cleaned symbol is in the chosen sector, each listing once."""
    l = listings.withColumn("_sym", clean_symbol("symbol"))
    return l.join(sector_symbols(sector_map, sector), "_sym", "left_semi").drop("_sym")


def display_label(symbol: Column, name: Column) -> Column:
    """``SYM (Name)``, or the bare symbol when the name is NULL or blank."""
    has = name.isNotNull() & (F.trim(name) != "")
    return F.when(has, F.concat(symbol, F.lit(" ("), name, F.lit(")"))).otherwise(symbol)


def name_lookup(symbols: DataFrame, listings: DataFrame) -> DataFrame:
    """Display labels for a set of cleaned symbols, named from their first listing."""
    names = first_listing(listings).select("symbol", "name")
    j = symbols.select("symbol").distinct().join(names, "symbol", "left")
    return j.select("symbol", display_label(F.col("symbol"), F.col("name")).alias("label"))


def universe_screen(listings: DataFrame, sector_map: DataFrame, exchange: str, sector: str,
                    status: str = "Active") -> DataFrame:
    """Active symbols on an exchange (exact match, else substring) within a sector."""
    f = first_listing(listings).filter(F.lower("status") == status.lower())
    f = f.filter(exchange_match(F.col("exchange"), f, exchange))
    keep = sector_symbols(sector_map, sector).withColumnRenamed("_sym", "symbol")
    return f.join(keep, "symbol", "left_semi").select("symbol", "name", "exchange", "status")


def risk_return_screen(bars: DataFrame, listings: DataFrame, sector_map: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` active stocks of every exchange and sector by annual return over annual volatility
    of their adjusted closes, ties by symbol. Symbols with fewer than two returns or no volatility
    are left out; a symbol counts in every sector the map gives it."""
    returns = simple_return(latest_bars(bars).filter("adjusted_close > 0"), ["symbol"], "ts", "adjusted_close")
    stats = returns.groupBy("symbol").agg(F.count("ret").alias("n"), (F.avg("ret") * 252).alias("ann_return"),
                                          (F.stddev_samp("ret") * 252 ** 0.5).alias("ann_vol")).filter("n >= 2 and ann_vol > 0")
    stocks = first_listing(listings).filter("lower(status) = 'active' and lower(asset_type) = 'stock' and exchange is not null")
    in_sector = sector_map.select(clean_symbol("symbol").alias("symbol"), F.lower(F.trim("sector")).alias("sector"))
    rows = (stats.join(stocks.select("symbol", "exchange"), "symbol")
            .join(in_sector.filter("sector is not null").distinct(), "symbol")
            .withColumn("ratio", F.col("ann_return") / F.col("ann_vol")))
    rank = F.row_number().over(Window.partitionBy("exchange", "sector").orderBy(F.desc("ratio"), "symbol"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "exchange", "sector", "rank", "symbol", "n", "ann_return", "ann_vol", "ratio")


def safe_label(label: Column) -> Column:
    """Keeps letters, digits, space, parentheses, dot, dash and underscore."""
    return F.regexp_replace(label, r"[^A-Za-z0-9 ().\-_]", "")
