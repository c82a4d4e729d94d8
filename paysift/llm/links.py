"""Links between items that share keys, without comparing all pairs of a large group.

A search for similar texts gives each item a few keys, such that any two similar
items have a common one. :func:`links_by_keys` compares items with a common key:
each item has its home at its most frequent key and visits other homes only where
its keys lead there, so a group of copies that share dozens of keys is brought
together once. :func:`connected` turns links into classes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm import tables as t

# Items, and the sum of their sizes, that one task compares with one another.
ROOM, LOAD = 2_000, 2_000_000
# Items of a home too large for one task that stand in each of its blocks, on average.
SHARED = 20
# Inverted lists up to this length are short; columns of long ones that are multiplied at once.
SHORT, COLUMNS = 16, 4_000

# Bodies of a group, which of them are residents, and whether these are to be compared
# with one another too; gives each a class number, equal for those connected by links.
Compare = Callable[[list, np.ndarray, bool], np.ndarray]


def merged(classes: np.ndarray, members: np.ndarray) -> None:
    """Make one class of all classes that occur among ``members``, in place."""
    found = np.unique(classes[members])
    if len(found) > 1:
        classes[np.isin(classes, found)] = found[0]


def intersections(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets at ``left`` (rows) with those at ``right`` (columns).

    No set repeats an element. Short inverted lists are scanned. Long ones are columns of zeros and ones, whose
    product counts the same much faster.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    element = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(element, kind="stable")
    owner, lengths = owner[order], np.bincount(element)
    starts = np.cumsum(lengths) - lengths
    row, column = np.full(len(sets), -1), np.full(len(sets), -1)
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))
    common = np.zeros((len(left), len(right)), np.float32)
    for length in range(2, SHORT + 1):
        lists = owner[starts[lengths == length][:, None] + np.arange(length)]
        rows, columns = row[lists], column[lists]
        for k in range(1, length):  # each list against itself, turned by k places
            turned = np.roll(columns, k, axis=1)
            met = (rows >= 0) & (turned >= 0)
            np.add.at(common, (rows[met], turned[met]), 1)
    long = np.flatnonzero(lengths > SHORT)
    for part in np.array_split(long, len(long) // COLUMNS + 1):
        ones = np.zeros((len(sets), len(part)), np.float32)
        for k, at in enumerate(part):
            ones[owner[starts[at]:starts[at] + lengths[at]], k] = 1
        common += ones[left] @ ones[right].T
    return common.astype(np.int64)


def key_kind(key: Column) -> Column:
    """The kind of a key, a number below 64, stands in its lowest bits."""
    return key.bitwiseAND(F.lit(63)).cast("int")


def links_by_keys(entries: DataFrame, items: DataFrame, bodies: DataFrame, compare: Compare, room: int = ROOM, load: int = LOAD) -> DataFrame:
    """``a, b``: links that connect all items that ``compare`` connects among those with enough common keys.

    ``entries`` has a ``key`` and the item ``a`` (rows may repeat), ``items`` each
    item's ``size`` and how many common keys of a ``kind`` it ``need``s to be linked;
    ``bodies`` has a ``body`` for every item. Two items are compared if the lower need
    of the two is met for any kind. Each item is linked with one member of its class,
    so there are no more links than items in groups.

    A home that is too large for one task is split into blocks with a few items in
    common. Those that its largest class leaves out then visit every block: two
    items of different classes can't both be in the largest.
    """
    posted = entries
    for name in ("shared-keys", "often-shared-keys"):  # leaving items out makes further keys single
        keys = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("a").alias("low"), F.max("a").alias("high"))
        keys = t.staged(keys.where("low != high").select("key", "n"), "repeated-keys")
        posted = posted.select("key", "a").join(keys, "key").distinct().withColumn("kind", key_kind(F.col("key")))
        posted = t.staged(posted, name)
        held = t.staged(posted.groupBy("a", "kind").agg(F.count(F.lit(1)).alias("held")), "keys-held")
        enough = t.staged(items.join(t.small(held), ["a", "kind"]).where("held >= need").distinct(), "sharing-items")
        posted = posted.join(t.small(enough.drop("held")), ["a", "kind"])
    homes = t.staged(posted.groupBy("a").agg(F.max("size").alias("size"), F.max(F.struct("n", "key")).alias("home")), "homes")
    visits = _visits(posted, homes)
    # Most items can live where they would visit, and then need no visit.
    nearer = visits.groupBy("a").agg(F.max("home").alias("host"))
    homes = t.staged(homes.join(nearer, "a", "left").select("a", "size", F.coalesce("host", "home").alias("home")), "homes")
    visits = _visits(posted, homes)
    met = t.staged(bodies.join(t.small(homes.select("a")), "a", "left_semi").dropDuplicates(["a"]), "met-bodies")

    links, blocks = _compared(homes, visits, met, compare, True, room, load)
    large = homes.join(blocks.where("blocks > 1").select("home"), "home")
    if large.isEmpty():
        return links
    large = large.join(connected(links), "a", "left").withColumn("class", F.coalesce("class", "a"))
    largest = (
        large.groupBy("home", "class").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("home").agg(F.max(F.struct("n", "class")).alias("most")).select("home", F.col("most.class").alias("largest"))
    )
    left_out = t.staged(large.join(largest, "home").where("class != largest").select("a", "size", "home"), "left-out")
    return links.unionByName(_compared(large.select("a", "size", "home"), left_out, met, compare, False, room, load)[0])


def _visits(posted: DataFrame, homes: DataFrame) -> DataFrame:
    """``a, size, home``: the later homes where an item has enough keys in common with residents."""
    held = t.staged(posted.select("key", "a", "kind", "need").join(homes, "a"), "held-keys")
    mixed = held.groupBy("key").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low != high").select("key")
    held = held.join(t.small(t.staged(mixed, "mixed-keys")), "key")
    hosts = held.select("key", F.col("home").alias("host")).distinct()
    visits = (
        held.join(hosts, "key").where("host > home").groupBy("a", "kind", "host")
        .agg(F.max("size").alias("size"), F.max("need").alias("need"), F.count(F.lit(1)).alias("common")).where("common >= need")
    )
    return t.staged(visits.select("a", "size", F.col("host").alias("home")).distinct(), "visits")


def _compared(residents: DataFrame, visits: DataFrame, bodies: DataFrame, compare: Compare, among: bool,
              room: int, load: int) -> tuple[DataFrame, DataFrame]:
    """Links of residents with visitors of their home and, if ``among``, with one another; the number of blocks by home."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        needed = F.greatest(F.count(F.lit(1)) / room, F.sum("size") / load)
        return rows.groupBy("home").agg(F.ceil(needed).cast("int").alias(name))

    plan = parts(residents, "blocks").join(parts(visits, "rows"), "home", "left").select("home", "blocks", F.coalesce("rows", F.lit(1)).alias("rows"))
    plan = t.staged(plan, "blocks")

    def each(number: str):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    place = F.xxhash64("a", F.lit(1))
    everywhere = F.pmod(place, F.col("blocks") * room) < SHARED
    own = residents.join(plan, "home").withColumn("own", F.pmod(F.xxhash64("a"), "blocks").cast("int"))
    own = own.select("a", "home", F.lit(True).alias("resident"), "own", everywhere.alias("everywhere"), "blocks", each("rows").alias("row"))
    own = own.select("*", F.explode(F.when(F.col("everywhere"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))).alias("block"))
    guests = visits.join(plan, "home").select(
        "a", "home", F.lit(False).alias("resident"), F.pmod(place, "rows").cast("int").alias("row"), each("blocks").alias("block"))
    columns = ["a", "home", "resident", "row", "block"]
    met = own.select(columns).unionByName(guests.select(columns)).join(bodies, "a")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        resident = group["resident"].to_numpy(bool)
        classes = compare(list(group["body"]), resident, among and group["row"].iloc[0] == 0)
        first = group["a"].groupby(classes).transform("first")
        return pd.DataFrame({"a": group["a"], "b": first})[group["a"] != first]

    schema = f"a {bodies.schema['a'].dataType.simpleString()}, b {bodies.schema['a'].dataType.simpleString()}"
    return t.staged(met.groupBy("home", "block", "row").applyInPandas(links, schema).distinct(), "links"), plan


def connected(links: DataFrame) -> DataFrame:
    """``a, class``: the smallest item each item of ``links`` (``a, b``) is connected with.

    Each round takes the smallest class among an item's neighbours and then the
    class of that class, so long chains close in few rounds.
    """
    edges = t.staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    classes = t.staged(edges.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("class")), "classes")
    while True:
        near = edges.join(classes.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("class").alias("near"))
        closer = classes.join(near, "a").select("a", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = closer.select(F.col("a").alias("class"), F.col("class").alias("next"))
        after = t.staged(closer.join(jump, "class").select("a", "old", F.col("next").alias("class")), "classes")
        if after.where("old != class").isEmpty():
            return after.select("a", "class")
        classes = after.select("a", "class")
