"""Watchlist parsing, symbol search and catalog maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.rows import all_present, any_differs
from wickline.functions.text import strip_whitespace
from wickline.operators.bars import first_n_per_key, series_marks
from wickline.schemas import DETAILS, INSTRUMENT


def split_watchlists(watchlists: DataFrame) -> DataFrame:
    """Explode each comma-separated watchlist into one row per non-blank ``token``. ``pos`` also counts blank tokens."""
    tokens = watchlists.select(
        "list_name", F.posexplode(F.split("list_text", ",")).alias("pos", "token")
    )
    return tokens.withColumn("token", strip_whitespace(F.col("token"))).where(
        F.col("token") != ""
    )


def listed_tickers(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's distinct tokens as ``symbol``."""
    return (
        split_watchlists(watchlists)
        .select("list_name", F.col("token").alias("symbol"))
        .distinct()
    )


def match_prefixes(prefixes: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the instruments whose ticker starts with a non-empty ``prefix`` (literal, case-sensitive match).

    Tickers are short, so exploding them into all their prefixes turns the search into an equi-join.
    """
    tickers = directory.where(F.col("symbol") != "")
    exploded = tickers.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("symbol")))
    )
    return exploded.select(
        F.left("symbol", "length").alias("prefix"), *INSTRUMENT
    ).join(prefixes, "prefix", "left_semi")


def search_symbols(searches: DataFrame, directory: DataFrame) -> DataFrame:
    """Return all prefix matches for each ``requested`` search term, after converting it to uppercase."""
    return match_prefixes(
        searches.select(F.upper("requested").alias("prefix")).distinct(), directory
    )


def select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the best match per prefix. Shorter tickers rank first, so an exact match is always preferred."""
    return first_n_per_key(matches, ["prefix"], "length(symbol), symbol, symbol_id")


def catalog_records(watchlists: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the best match for each watchlist token that has one, keyed by that token as ``requested``."""
    tokens = (
        split_watchlists(watchlists).select(F.col("token").alias("prefix")).distinct()
    )
    return select_best_matches(match_prefixes(tokens, directory)).withColumnRenamed(
        "prefix", "requested"
    )


def resolve_tokens(watchlists: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each token's watchlist count, match count and resolved instrument."""
    tokens = (
        listed_tickers(watchlists)
        .groupBy(F.col("symbol").alias("prefix"))
        .agg(F.count("*").alias("lists"))
    )
    candidate = F.struct(F.length("symbol").alias("length"), "symbol", "symbol_id")
    matches = match_prefixes(tokens, directory).groupBy("prefix")
    matches = matches.agg(F.count("*").alias("hits"), F.min(candidate).alias("best"))
    symbol = F.col("best.symbol")
    resolution = (
        F.when(symbol.isNull(), "none")
        .when(symbol == F.col("prefix"), "exact")
        .otherwise("prefix")
    )
    return tokens.join(matches, "prefix", "left").select(
        F.col("prefix").alias("token"),
        "lists",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        "best.symbol",
        "best.symbol_id",
        resolution.alias("resolution"),
    )


def with_upsert_outcome(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``outcome``: ``replaced`` if the record's key already exists in ``catalog``, otherwise ``inserted``."""
    existing = catalog.select("requested", F.lit("replaced").alias("outcome"))
    return records.join(existing, "requested", "left").fillna({"outcome": "inserted"})


def catalog_symbols(catalog: DataFrame) -> DataFrame:
    """Return the downloadable tickers, each with its lowest ``symbol_id``."""
    valid_records = catalog.where(all_present(["symbol", "symbol_id"]))
    return valid_records.groupBy("symbol").agg(F.min("symbol_id").alias("symbol_id"))


def audit_catalog(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Compare each catalog record with the broker's current record for the same id."""
    status = (
        F.when(~all_present(["saved.symbol", "saved.symbol_id"]), "no_key")
        .when(F.col("listed.symbol_id").isNull(), "retired")
        .when(any_differs("saved", "listed", ["symbol"]), "renamed")
        .when(any_differs("saved", "listed", DETAILS), "outdated")
        .otherwise("current")
    )
    join_condition = F.col("saved.symbol_id") == F.col("listed.symbol_id")
    joined = catalog.alias("saved").join(
        directory.alias("listed"), join_condition, "left"
    )
    return joined.select(
        "requested",
        "saved.symbol",
        "saved.symbol_id",
        status.alias("verdict"),
        F.col("listed.symbol").alias("listed_symbol"),
        F.coalesce(F.col("saved.symbol") != F.col("requested"), F.lit(False)).alias(
            "misfiled"
        ),
    )


def measure_coverage(
    watchlists: DataFrame, catalog: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count each watchlist's tickers in the catalog and the store, and report its oldest series watermark."""
    catalog_keys = catalog.select(F.col("requested").alias("symbol"), "requested")
    stored = (
        series_marks(bars)
        .groupBy("symbol")
        .agg(F.count("*").alias("series"), F.min("last_end").alias("mark"))
    )
    tickers = (
        listed_tickers(watchlists)
        .join(catalog_keys, "symbol", "left")
        .join(stored, "symbol", "left")
    )
    joined = watchlists.select("list_name").join(tickers, "list_name", "left")
    return joined.groupBy("list_name").agg(
        F.count("symbol").alias("tickers"),
        F.count("requested").alias("in_catalog"),
        F.count("series").alias("in_store"),
        F.coalesce(F.sum("series"), F.lit(0)).alias("series_count"),
        F.min("mark").alias("oldest_mark"),
    )
