"""The trie of all prefixes of conversations that are rebuilt from a shared head.

A rebuilt conversation is the first turns of a base conversation followed by its
own turns after a cut. No rebuilt text is ever put together: a sequence of turns
has a fingerprint in a monoid, and fingerprints of parts combine.

* The element of one turn is ``(1, h)`` with a hash ``h`` of its role and text.
* The product of ``(m, a)`` and ``(n, b)`` is ``(m + n, a + x**m * b)`` modulo a
  prime, with three primes side by side. It is associative and can be divided by a
  known head, so the prefix of a rebuilt conversation follows from three stored
  prefixes: of the base up to the head's end, of the conversation up to the cut, and
  of the conversation up to the turn.

Prefixes with equal fingerprints form a node. Each keeps references to the stored
turns that it may end with; these are read back and compared, with the parent's
fingerprint. If a node mixes different turns, all is done again with other hashes,
so the result is exact.

What a node's subtree adds up to comes from its members: a node belongs to its
smallest member, so each conversation owns the nodes from some depth to its end, and
sums over a subtree are sums over the members' own parts. No step goes level by
level, and every count combines within tasks before it is shuffled.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teachload.sources.sinks import write_table

#: The three largest primes below 2**31, and a factor for each.
PRIMES = (2147483647, 2147483629, 2147483587)
FACTORS = (1284865837, 1181783497, 784588716)
LANES = range(len(PRIMES))
NO_TURN = -(1 << 63)


def power(lane: int, exponent: str, inverse: bool = False) -> Column:
    """The lane's factor (or its inverse) to a power below 2**31, modulo the lane's prime.

    ``exponent`` is an SQL expression. It is read bit by bit, with a constant for each bit.
    """
    prime = PRIMES[lane]
    square = pow(FACTORS[lane], -1, prime) if inverse else FACTORS[lane]
    out = "1L"
    for bit in range(31):
        out = f"({out} * IF(({exponent}) & {1 << bit}L = 0, 1L, {square}L) % {prime}L)"
        square = square * square % prime
    return F.expr(out)


def stored_turns(turns: DataFrame, seed: int, block: int) -> DataFrame:
    """Turns in order, with the product of each block of turn numbers up to the turn.

    ``s`` is the second part of that product, ``t`` the turn's own share of it.
    """
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.floor(F.col("turn") / block), F.lit(NO_TURN)).alias("block"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashes = {
        f"t{i}": F.pmod(F.xxhash64(F.lit(seed * len(PRIMES) + i), "role", "text"), F.lit(PRIMES[i])) for i in LANES
    }
    rows = rows.withColumn("at", F.row_number().over(order).cast("long")).withColumns(hashes)
    rows = rows.withColumns({f"t{i}": F.col(f"t{i}") * power(i, "at") % PRIMES[i] for i in LANES})
    sums = {f"s{i}": F.sum(f"t{i}").over(running) % PRIMES[i] for i in LANES}
    chars = F.length("text").cast("long")
    return rows.withColumns({**sums, "chars": chars, "upto": F.sum(chars).over(running)}).drop("turn")


def prefixes(stored: DataFrame) -> DataFrame:
    """Every prefix of every stored conversation: its length ``pos``, product and code points.

    Blocks are scanned by their products, so no long conversation is summed in one task.
    """
    products = [f"s{i}" for i in LANES]
    ends = stored.groupBy("conv_id", "block").agg(
        F.max("at").alias("n"), F.max("upto").alias("of"), F.max_by(F.struct(*products), "at").alias("s")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({"before": F.sum("n").over(earlier), "read": F.sum("of").over(earlier)})
    shifted = {
        f"b{i}": F.sum(F.col("s")[f"s{i}"] * power(i, "coalesce(before, 0)") % PRIMES[i]).over(earlier)
        % PRIMES[i]
        for i in LANES
    }
    starts = ends.withColumns(shifted).where("before is not null").drop("n", "of", "s")
    rows = stored.drop("role", "text").join(starts, ["conv_id", "block"], "left")
    before = F.coalesce("before", F.lit(0))
    moved = {}
    for i in LANES:
        shift = power(i, "coalesce(before, 0)")
        moved[f"s{i}"] = (F.coalesce(f"b{i}", F.lit(0)) + F.col(f"s{i}") * shift) % PRIMES[i]
        moved[f"t{i}"] = F.col(f"t{i}") * shift % PRIMES[i]
    return rows.select(
        "conv_id",
        (before + F.col("at")).alias("pos"),
        F.struct("conv_id", "block", "at").alias("turn"),
        "chars",
        (F.coalesce("read", F.lit(0)) + F.col("upto")).alias("upto"),
        *(c.alias(name) for name, c in moved.items()),
    )


def _node(depth: Column, lanes: list[Column]) -> Column:
    return F.concat_ws(".", depth, *lanes)


def rebuilt(known: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row for each conversation: where its head ends, its cut, and both their products."""
    state = F.struct("pos", "upto", *(f"s{i}" for i in LANES))
    whole = known.withColumn("cut", head.cast("long")).groupBy("conv_id", "cut").agg(
        F.max("pos").alias("n"),
        F.max("upto").alias("chars"),
        F.max(F.when(F.col("pos") <= F.col("cut"), state)).alias("own"),
    )
    whole = write_table(whole.withColumn("base", base.cast("long")), "conversations")
    sizes = whole.select(F.col("conv_id").alias("base"), F.col("n").alias("base_n"))
    heads = known.select(F.col("conv_id").alias("base"), F.col("pos").alias("k"), state.alias("of_base"))
    found = (
        whole.join(sizes, "base", "left")
        .withColumn("k", F.least("cut", F.coalesce("base_n", F.lit(0))))
        .join(heads, ["base", "k"], "left")
    )
    zero = F.struct(*(F.lit(0).cast("long").alias(f) for f in ("pos", "upto", *(f"s{i}" for i in LANES))))
    own, of_base = F.coalesce("own", zero), F.coalesce("of_base", zero)
    # A head may be shorter than the cut it stands for; the rest moves up by as much.
    moved = [power(i, "cut - k", inverse=True).alias(f"s{i}") for i in LANES]
    return found.select(
        "conv_id",
        "base",
        "cut",
        "k",
        own.alias("own"),
        of_base.alias("of_base"),
        F.struct(*moved).alias("shift"),
        (F.col("k") + F.greatest(F.col("n") - F.col("cut"), F.lit(0))).alias("length"),
        (of_base["upto"] + F.col("chars") - own["upto"]).alias("total"),
    )


def memberships(known: DataFrame, convs: DataFrame) -> DataFrame:
    """A row for each prefix of each rebuilt conversation: ``node, parent, conv_id`` and more."""
    own = convs.join(known, "conv_id").where("pos > cut").withColumn("depth", F.col("k") + F.col("pos") - F.col("cut"))
    values, parents = [], []
    for i in LANES:
        p = PRIMES[i]
        shift = F.col("shift")[f"s{i}"]
        rest = F.pmod(F.col(f"s{i}") - F.col("own")[f"s{i}"], F.lit(p))
        values.append((F.col("of_base")[f"s{i}"] + shift * rest) % p)
        less = F.pmod(F.col(f"s{i}") - F.col(f"t{i}") - F.col("own")[f"s{i}"], F.lit(p))
        parents.append((F.col("of_base")[f"s{i}"] + shift * less) % p)
    depth = F.col("depth")
    after = F.col("of_base")["upto"] + F.col("upto") - F.col("own")["upto"]

    def part(rows: DataFrame, values: list[Column], parents: list[Column], after: Column) -> DataFrame:
        return rows.select(
            "conv_id",
            depth.alias("depth"),
            _node(depth, values).alias("node"),
            _node(depth - 1, parents).alias("parent"),
            "turn",
            "chars",
            (after - F.col("chars")).alias("before"),
            (depth == F.col("length")).alias("last"),
        )

    upto = F.explode(F.sequence(F.lit(1).cast("long"), "k")).alias("depth")
    heads = convs.where("k > 0").select("conv_id", "length", "base", upto)
    of_base = known.withColumnsRenamed({"conv_id": "base", "pos": "depth"})
    heads = heads.join(of_base, ["base", "depth"])
    tops = convs.select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        _node(F.lit(0), [F.lit(0) for _ in LANES]).alias("node"),
        F.lit(None).cast("string").alias("parent"),
        F.lit(None).cast(known.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("chars"),
        F.lit(0).cast("long").alias("before"),
        (F.col("length") == 0).alias("last"),
    )
    here = [F.col(f"s{i}") for i in LANES]
    above = [F.pmod(F.col(f"s{i}") - F.col(f"t{i}"), F.lit(PRIMES[i])) for i in LANES]
    parts = part(own, values, parents, after), part(heads, here, above, F.col("upto")), tops
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mixed_nodes(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Nodes whose prefixes differ in the last turn, as stored, or in the parent."""
    ends = members.where("depth > 0").select("node", "parent", "turn").distinct()
    texts = stored.select(F.struct("conv_id", "block", "at").alias("turn"), "role", "text")
    said = F.struct("parent", "role", "text")
    return (
        ends.join(texts, "turn")
        .groupBy("node")
        .agg(F.min(said).alias("least"), F.max(said).alias("most"))
        .where("least != most")
    )


def _joined_digests(batches):
    """SHA-256 of each node's comma-joined texts, which come in order, node by node."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def ending_digests(members: DataFrame, run: int = 256) -> DataFrame:
    """``node, ends_sha256`` of the conversations that end at each node, in ascending order.

    Their ids are joined in runs of neighbouring ids first, so that a node at which many
    end has few rows, and its digest reads them one after another.
    """
    runs = (
        members.where("last")
        .groupBy("node", F.floor(F.col("conv_id") / run).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInPandas(
        _joined_digests, "node string, ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, base: Column, head: Column, block: int = 4096) -> DataFrame:
    """One row for each distinct prefix of the rebuilt conversations, from the root on.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other
    columns are ignored. ``base`` and ``head`` are expressions of ``conv_id``: a conversation
    becomes the first ``head`` turns of conversation ``base`` (all if it has fewer, none
    if there is none) and its own turns after its first ``head``.

    Turns go by ``turn``, null first, then by role and text; a null role or text is empty;
    repeated rows are turns of their own. Rows without ``conv_id`` take no part. An empty
    table has no nodes. ``block`` is how many turn numbers are summed in one go.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (code points that sharing saves in the
    subtree) and ``ends_sha256`` (of the ids that end there, ascending and comma-joined).
    """
    for seed in range(1 << 10):
        stored = write_table(stored_turns(turns, seed, block), "stored_turns")
        known = write_table(prefixes(stored), "turn_prefixes")
        convs = write_table(rebuilt(known, base, head), "rebuilt_conversations")
        members = write_table(memberships(known, convs), "prefix_members")
        if mixed_nodes(members, stored).isEmpty():
            return _summary(members, convs)
    raise RuntimeError("no seed tells all prefixes apart")


def _summary(members: DataFrame, convs: DataFrame) -> DataFrame:
    nodes = members.groupBy("node").agg(
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("before").alias("before"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = write_table(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "prefix_nodes")
    owned = nodes.groupBy("conv_id").agg(
        F.min("before").alias("owned_from"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )
    worth = write_table(convs.select("conv_id", "total").join(owned, "conv_id", "left"), "owned_prefixes")
    own = F.coalesce(F.col("total") - F.col("owned_from"), F.lit(0))
    sums = members.select("node", "conv_id").join(worth, "conv_id").groupBy("node").agg(
        F.sum("total").alias("read"),
        F.sum(own).alias("unique"),
        F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"),
        F.min(F.struct("conv_id", "owned_from"))["owned_from"].alias("owned_from"),
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    unique = F.col("unique") - (F.col("before") - F.col("owned_from"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(above, "parent", "left")
        .join(sums, "node")
        .join(ending_digests(members), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("read") - F.col("n_convs") * F.col("before") - unique).alias("saved_tokens"),
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )
