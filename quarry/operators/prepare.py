"""Row and column preparation: projection, conforming, null handling, enrichment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.coordinates import location_part


def project(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep some columns, optionally under new names (``{source: target}``)."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    return df.select(*[F.col(f"`{c}`") for c in mapping])


def conform(df: DataFrame, rename: Mapping[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Rename columns and drop others, e.g. reduce a catalogue to id and title."""
    out = df.withColumnsRenamed(dict(rename)) if rename else df
    return out.drop(*drop)


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN in floating columns) in any column of ``subset``.

    By default every column counts, so a null in a column no later step uses
    still removes the row.
    """
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def split_into(df: DataFrame, column: str, sep: str, names: Sequence[str]) -> DataFrame:
    """Split ``column`` on the regular expression ``sep`` into new columns ``names``, by position.

    A missing element gives null rather than an error.
    """
    parts = F.split(F.col(f"`{column}`"), sep, -1)
    return df.withColumns({name: F.get(parts, i) for i, name in enumerate(names)})


def remove_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Delete every occurrence of the literal ``text`` from ``column``."""
    return df.withColumn(column, F.replace(F.col(f"`{column}`"), F.lit(text), F.lit("")))


def flatten_ranked(df: DataFrame, column: str, keep: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """One row per element of an array of structs, its fields lifted into columns.

    ``rank`` is the element's 1-based position, so a ranked list stays ranked.
    """
    exploded = df.select(*[F.col(c) for c in keep], F.posexplode(F.col(column)).alias("_pos", "_element"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(rank), "_element.*")


def to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace columns by their double value; text that is not a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def where_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals a typed literal."""
    return df.where(F.col(key) == F.lit(value))


def where_any(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Rows whose ``key`` is one of ``values``."""
    return df.where(F.col(key).isin(list(values)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included as one row."""
    return df.select(column).distinct()


def enrich(facts: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of facts to a dimension; the key appears once, unmatched facts vanish.

    No join strategy is forced: adaptive execution turns the join into a
    broadcast when the dimension's measured size allows, and otherwise keeps
    a sort-merge join whose skewed partitions (a heavily rated movie, say)
    it splits.
    """
    return facts.join(dim, on=on, how="inner")


def with_keys_in(facts: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Facts whose ``key`` occurs among ``requests[key]``; a key asked for twice counts once."""
    return facts.join(requests.select(key), on=key, how="left_semi")


def clean_points(df: DataFrame, id_col: str, location_col: str, id_name: str = "dr_number") -> DataFrame:
    """Distinct (id, location text) pairs with a location, turned into (id, lat, lon) doubles.

    Rows equal in id and exact location text collapse to one; rows without a
    location are dropped.  Unparseable text keeps the row with null
    coordinates, so a later clustering step decides what to do with it.
    """
    pairs = (
        df.select(F.col(f"`{id_col}`").alias(id_name), F.col(f"`{location_col}`").alias("location"))
        .where(F.col("location").isNotNull())
        .distinct()
    )
    return pairs.select(id_name, location_part("location", 0).alias("lat"), location_part("location", 1).alias("lon"))


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number rows densely from 0 in a total order without a single-partition pass over the rows.

    The rows are range-partitioned and sorted by ``order`` and materialised
    once, each row keeping its partition number and its position within the
    partition.  A running sum over the per-partition row counts gives each
    partition's starting number; that table has one row per partition, so
    it is small whatever the data size, and is broadcast back to the rows.
    Nothing passes through the driver.
    """
    from quarry.session import cut_lineage

    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    ordered = cut_lineage(ordered, "dense_sequence")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    return ordered.join(F.broadcast(starts), "_pid").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_local")).cast("bigint").alias(name)
    )
