"""Headed CSV: vendor CSV folders in, clean tables out, and per-symbol export folders."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlake.functions.columns import clean_symbol
from marketlake.operators.universe import display_label, first_listing, safe_label

# Case-insensitive vendor header aliases per table profile, canonical name first.
ALIASES = {
    "equity": {"ts": ["timestamp", "datetime", "date", "time", "ts"], "symbol": ["symbol", "ticker", "sym"],
               "currency": ["currency", "curr"], "open": ["open", "o"], "high": ["high", "h"], "low": ["low", "l"],
               "close": ["close", "c", "price", "last"], "volume": ["volume", "v"],
               "adjusted_close": ["adjusted_close", "adj close", "adj_close"]},
    "fx": {"ts": ["timestamp", "datetime", "date", "time", "ts"], "pair": ["pair", "symbol"], "mid": ["mid", "price"],
           "bid": ["bid"], "ask": ["ask"]},
    "option": {"ts": ["timestamp", "datetime", "date", "time", "ts", "quote_ts"],
               "symbol": ["symbol", "underlying", "ticker"], "expiry": ["expiry", "expiration", "exp"],
               "option_type": ["option_type", "type", "cp", "optiontype"], "currency": ["currency", "curr"],
               "strike": ["strike", "strikeprice"]},
    "option_features": {"symbol": ["symbol", "underlying", "ticker", "root"],
                        "expiration": ["expiration", "expiry", "maturity", "exp_date"],
                        "implied_volatility": ["implied_volatility", "iv", "impl_vol", "impliedvol"],
                        "delta": ["delta"], "gamma": ["gamma"], "vega": ["vega", "nu"], "theta": ["theta"],
                        "rho": ["rho"], "volume": ["volume", "vol"], "open_interest": ["open_interest", "openinterest", "oi"],
                        "timestamp": ["timestamp", "quote_time", "quote_ts", "datetime", "date", "time"]},
    "listing": {"symbol": ["symbol", "ticker"], "name": ["name"], "exchange": ["exchange"],
                "asset_type": ["asset_type", "assettype"], "ipo_date": ["ipo_date", "ipodate"],
                "delisting_date": ["delisting_date", "delistingdate"], "status": ["status"]},
}
# Types of the roles; the others that are not text are double.
TYPES = {"ts": "timestamp", "timestamp": "timestamp", "expiry": "date", "expiration": "date", "ipo_date": "date",
         "delisting_date": "date", "volume": "bigint", "open_interest": "bigint"}
TEXT = ("symbol", "pair", "currency", "option_type", "name", "exchange", "asset_type", "status")
REQUIRED = {"option_features": ("symbol", "expiration")}


def resolve_columns(columns: Sequence[str], profile: str) -> dict[str, str | None]:
    """Role -> column: the canonical name, then each alias in order, matched ignoring case. Required
    roles that are missing raise ``ValueError``."""
    lower = {c.lower(): c for c in columns}
    found = {}
    for role, names in ALIASES[profile].items():
        found[role] = next((lower[n] for n in names if n in lower), None)
    missing = [r for r in REQUIRED.get(profile, ()) if found[r] is None]
    if missing:
        raise ValueError(f"missing required columns for {profile}: {missing}")
    return found


def apply_profile(df: DataFrame, profile: str, keep_other: bool = True) -> DataFrame:
    """Rename vendor headers to canonical role names; absent roles become NULL columns and other
    columns pass through."""
    found = resolve_columns(df.columns, profile)
    used = {c for c in found.values() if c}
    roles = [(F.col(c) if c else F.lit(None)).alias(r) for r, c in found.items()]
    rest = [F.col(c) for c in df.columns if c not in used and c not in found] if keep_other else []
    return df.select(*roles, *rest)


def _cells(line: str, sep: str) -> Column:
    """The values of a CSV line, without outer quotes; a doubled quote inside stands for one."""
    s = re.escape(sep)
    found = F.regexp_extract_all(F.concat(F.lit(sep), F.col(line)), F.lit(f'{s}("[^"]*(?:""[^"]*)*"|[^{s}]*)'), F.lit(1))
    return F.transform(found, lambda c: F.when(c.startswith('"') & (F.length(c) > 1), F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def _places(names: str, profile: str) -> Column:
    """Where in the array ``names`` of header cells each role of the profile stands, from 1; NULL if absent."""
    place = lambda n: F.nullif(F.array_position(names, n), F.lit(0))
    return F.struct(*[F.coalesce(*map(place, aliases)).cast("int").alias(r) for r, aliases in ALIASES[profile].items()])


def _header(line: str, sep: str) -> Column:
    return F.transform(_cells(line, sep), lambda c: F.lower(F.trim(F.ltrim(c, F.lit("\ufeff")))))


def _typed(rows: DataFrame, profile: str, symbol_from_file: bool) -> DataFrame:
    """The roles of ``rows`` (file_name, at_role, cells) as typed columns; rows of files without any are dropped."""
    def typed(role: str) -> Column:
        text = F.nullif(F.trim(F.get("cells", F.col(f"at_role.{role}") - 1)), F.lit(""))
        if role == "symbol" and symbol_from_file:
            stem = clean_symbol(F.regexp_extract("file_name", r"^([^.]+)", 1))
            return F.when(F.col("at_role.symbol").isNull(), stem).otherwise(text)
        return text if role in TEXT else text.try_cast(TYPES.get(role, "double"))

    named = rows.filter(F.coalesce(*[F.col(f"at_role.{r}") for r in ALIASES[profile]]).isNotNull())
    return named.select(*[typed(r).alias(r) for r in ALIASES[profile]])


def csv_scan(spark: SparkSession, paths: str | Sequence[str], profile: str = "equity",
             symbol_from_file: bool = True, sep: str = ",") -> DataFrame:
    """Read headed CSV files into a table with the profile's roles as typed columns.

    Each file is read by its own header line, so files may differ in columns, their number and order. A role
    without a column, and a value that doesn't fit its type, is NULL. A file whose header names no role
    gives no rows. Where a file has no symbol column, the symbol is the start of the file's name. A value
    must not hold a line break, so large files are read in parts."""
    lines = (spark.read.option("recursiveFileLookup", True).text(paths)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
                     F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("at"))
             .filter(F.trim("value") != ""))
    heads = (lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).withColumn("names", _header("header", sep))
             .select("file", "header", _places("names", profile).alias("at_role")))
    rows = lines.drop("at").join(heads, "file").filter(F.col("value") != F.col("header"))
    return _typed(rows.select("file_name", "at_role", _cells("value", sep).alias("cells")), profile, symbol_from_file)


def csv_bodies(files: DataFrame, name: str, body: str, profile: str = "equity", symbol_from_file: bool = True,
               sep: str = ",") -> DataFrame:
    """``csv_scan`` of files that are already rows of a table, with their whole text in ``body``.

    Nothing is joined or shuffled: each row holds its own header."""
    lines = files.select(F.col(name).cast("string").alias("file_name"), F.filter(F.split(body, r"\r?\n"), lambda x: F.trim(x) != "").alias("lines"))
    heads = lines.withColumn("header", F.get("lines", F.lit(0))).withColumn("names", _header("header", sep))
    rows = heads.select("file_name", _places("names", profile).alias("at_role"), F.explode(F.filter("lines", lambda x: x != F.col("header"))).alias("value"))
    return _typed(rows.select("file_name", "at_role", _cells("value", sep).alias("cells")), profile, symbol_from_file)


def csv_sink(df: DataFrame, path: str, keys: Sequence[str], ts: str | None = None, float_format: str | None = None,
             sep: str = ",", partitions: int | None = None) -> str:
    """Write headed CSV sorted by key and time: range partitioning on the keys gives each file a
    contiguous key range, rows sorted within. ``float_format`` is a printf pattern such as ``%.6f``."""
    order = [*keys, *([ts] if ts else [])]
    out = df
    if float_format:
        out = out.select(*[F.when(F.col(f.name).isNotNull(), F.format_string(float_format, F.col(f.name))).alias(f.name)
                           if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
                           for f in df.schema.fields])
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    out = out.repartitionByRange(n, *keys).sortWithinPartitions(*order)
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    return path


EXPORT_COLUMNS = ("ts", "open", "high", "low", "close", "adjusted_close", "volume")


def per_symbol_export(bars: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """One headed CSV folder per symbol (``label=SYM (Company)``) of its bars in ts order, replaced
    on rerun; returns one row per label with the bar count and time span."""
    names = first_listing(listings).select("symbol", "name")
    b = bars.join(names, "symbol", "left").withColumn("label", safe_label(display_label(F.col("symbol"), F.col("name"))))
    (b.select("label", *EXPORT_COLUMNS).repartition("label").sortWithinPartitions("label", "ts")
     .write.mode("overwrite").option("header", True).partitionBy("label").csv(path))
    return b.groupBy("label", "symbol").agg(F.count("*").alias("n_bars"), F.min("ts").alias("first_ts"),
                                            F.max("ts").alias("last_ts"))
