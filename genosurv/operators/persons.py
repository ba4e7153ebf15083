"""The same person in several registry rows, despite a misspelt name.

Rows belong together if they have the same address and their names differ by at
most one character. Names are not compared with each other. Each is indexed by
what is left when one of its characters is taken out:

* Names that are equal but for one replaced character leave the same rest at the
  same place.
* A name that lacks a character of another one is itself that other one's rest.

So within an index entry it is enough to tie every name to one of the others.
Rows that are tied through other rows are one person as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genosurv.operators.graph import components
from genosurv.operators.lookup import look_up
from genosurv.session import stored

#: Words of an address that tell nothing: "д" stands before a house number.
FILLERS = ("д",)


def words(text: Column) -> Column:
    """Runs of letters or digits, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def address_key(address: Column) -> Column:
    """An address's words in order; NULL without a digit, as a town alone tells nobody apart."""
    kept = F.filter(words(address), lambda w: ~w.isin(*FILLERS))
    return F.when(address.rlike(r"\p{N}"), F.array_join(kept, " "))


def name_key(name: Column) -> Column:
    """The first two words of a name; NULL unless both have two characters or more."""
    first = F.slice(words(name), 1, 2)
    return F.when((F.size(first) == 2) & ~F.exists(first, lambda w: F.length(w) < 2), F.array_join(first, " "))


def misspelt_links(names: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that tie names with at most one differing character at the same ``address``.

    ``names`` has each pair of ``address`` and ``name`` once, with a number ``id``.
    """
    rest = lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name")))
    places = F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: F.struct(i.alias("place"), F.when(i == 0, F.col("name")).otherwise(rest(i)).alias("rest")))
    index = names.select("id", "address", F.inline(places))
    entry = ["address", "rest"]
    whole = F.max(F.when(F.col("place") == 0, F.col("id"))).over(Window.partitionBy(*entry))
    first = F.min("id").over(Window.partitionBy(*entry, "place"))
    found = index.withColumns({"whole": whole, "first": first})
    tied = found.select("id", "place", F.explode(F.array("whole", "first")).alias("b")).filter("place > 0 AND b IS NOT NULL AND id <> b")
    return tied.select(F.col("id").alias("a"), "b")


def same_persons(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``person`` to registry rows: the smallest of its rows' ``keys``, joined by "/".

    Rows whose address or name says too little are persons of their own.
    """
    own = F.concat_ws("/", *keys)
    placed = stored(rows.select("*", own.alias("_own"), address_key(F.col("address")).alias("_address"), name_key(F.col("name")).alias("_name")), "registry_rows")
    known = placed.filter("_address IS NOT NULL AND _name IS NOT NULL")
    names = known.groupBy(F.col("_address").alias("address"), F.col("_name").alias("name")).agg(F.min("_own").alias("least"))
    names = stored(names.withColumn("id", F.monotonically_increasing_id()), "registry_names")
    roots = components(misspelt_links(names)).select(F.col("node").alias("id"), "root")
    grouped = stored(names.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "registry_groups")
    smallest = grouped.groupBy("root").agg(F.min("least").alias("person"))
    persons = grouped.join(smallest, "root").select(F.col("address").alias("_address"), F.col("name").alias("_name"), "person")
    found = look_up(placed, persons, ["_address", "_name"])
    return found.select(*rows.columns, F.coalesce("person", "_own").alias("person"))
