"""Chat formatting with the cheapest repair of the turns' roles.

A conversation should open with an optional system turn and then alternate
between user and assistant, who has the last word. Where it doesn't, dynamic
programming over the role of the last turn finds the cheapest mix of three
repairs: merge a turn into the one before, give it another role, or insert an
empty turn. Repairs of consecutive parts combine like distances, so a very
long conversation is repaired in parts, on many machines.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tiffin.llm.places import placed

MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 1.0, 3.0
START, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
#: The roles that may follow each role.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
STATES = tuple(FOLLOWS)
#: A part of a conversation holds the turns whose numbers agree when divided by this,
#: and no more turns than this.
PART_TURNS = 4096

Step = tuple[str, str, str]


@lru_cache(10_000)
def _options(last: str, role: str | None) -> list[tuple[float, Step]]:
    """What can become of a turn after a turn of role `last`: the cost, then the
    action, the role of an empty turn put before it, and the turn's new role."""
    found = []
    for new in STATES[1:]:
        label = 0.0 if new == role else RELABEL if role in STATES[1:] else NAME
        how = "keep" if new == role else "relabel"
        if new in FOLLOWS[last]:
            found.append((label, (how, START, new)))
        if new == last:
            found.append((label + MERGE, ("merge", START, new)))
        found += [(label + INSERT, (how, empty, new)) for empty in FOLLOWS[last] if new in FOLLOWS[empty]]
    return found


@lru_cache(512)
def repair(roles: tuple[str | None, ...], first: str = START) -> dict[str, tuple[float, tuple[Step, ...]]]:
    """For each role that the last turn can get: the least cost, and a step for each turn."""
    best: dict[str, tuple[float, object]] = {first: (0.0, None)}
    for role in roles:
        after: dict[str, tuple[float, object]] = {}
        for last, (cost, steps) in best.items():
            for more, step in _options(last, role):
                if step[2] not in after or cost + more < after[step[2]][0]:
                    after[step[2]] = (cost + more, (steps, step))
        best = after
    return {last: (cost, _in_order(steps)) for last, (cost, steps) in best.items()}


def _in_order(steps: object) -> tuple[Step, ...]:
    out = []
    while steps is not None:
        steps, step = steps
        out.append(step)
    return tuple(reversed(out))


def _end_cost(last: str) -> float:
    return {ASSISTANT: 0.0, USER: INSERT}.get(last, 2 * INSERT)


@F.arrow_udf(ArrayType(DoubleType()))
def _costs(roles: pa.Array) -> pa.Array:
    """The least cost of a part from each state to each state, row by row."""
    none = (float("inf"), ())
    return pa.array([[repair(tuple(r), a).get(b, none)[0] for a in STATES for b in STATES] for r in roles.to_pylist()], pa.list_(pa.float64()))


_WAY = StructType([StructField("first", StringType()), StructField("last", StringType())])


def _way(costs: list[list[float]]) -> list[tuple[str, str]]:
    """The states before and after each part on the cheapest way through all of them."""
    best: dict[str, tuple[float, tuple[str, ...]]] = {START: (0.0, (START,))}
    for part in costs:
        after: dict[str, tuple[float, tuple[str, ...]]] = {}
        for a, (cost, way) in best.items():
            for b, more in zip(STATES, part[STATES.index(a) * 4 :][:4]):
                if cost + more < after.get(b, (float("inf"),))[0]:
                    after[b] = (cost + more, (*way, b))
        best = after
    way = min((cost + _end_cost(last), STATES.index(last), way) for last, (cost, way) in best.items())[2]
    return list(zip(way, way[1:]))


@F.arrow_udf(ArrayType(_WAY))
def _ways(costs: pa.Array) -> pa.Array:
    rows = [[{"first": a, "last": b} for a, b in _way(parts)] for parts in costs.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("first", pa.string()), ("last", pa.string())])))


_STEP = StructType([StructField(n, StringType()) for n in ("action", "empty", "role")])


@F.arrow_udf(ArrayType(_STEP))
def _steps(roles: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    names = ("action", "empty", "role")
    rows = [[dict(zip(names, s)) for s in repair(tuple(r), a)[b][1]] for r, a, b in zip(roles.to_pylist(), first.to_pylist(), last.to_pylist())]
    return pa.array(rows, pa.list_(pa.struct([(n, pa.string()) for n in names])))


def _open(role):
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


CLOSE = "<|im_end|>\n"


def _cut_crowded_parts(rows: DataFrame) -> DataFrame:
    """Number the `piece` of each turn in its part. Turns without a number, or with
    the same one, can crowd a part; it is cut by the places of its turns in order."""
    crowded = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).where(F.col("n") > PART_TURNS).checkpoint()
    if crowded.isEmpty():
        return rows.withColumn("piece", F.lit(0).cast("long"))
    crowded, same = crowded.alias("c"), F.expr("r.conv_id <=> c.conv_id and r.part = c.part")
    dense = rows.alias("r").join(crowded, same, "left_semi").distinct().select(F.struct("conv_id", "part").alias("tree"), "said")
    cut = placed(dense, ["said"]).select("tree.conv_id", "tree.part", "said", F.floor(F.col("place") / PART_TURNS).alias("piece"))
    return rows.alias("r").join(crowded, same, "left_anti").withColumn("piece", F.lit(0).cast("long")).unionByName(cut)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each part of each conversation: `part` from 0 on, `n_turns`,
    `repaired` (the turns that weren't kept as they were), and `chat`. The chats
    of all parts in order are the whole conversation.

    Roles are compared without case and outer white space. A null text is empty.
    Repeated rows count once; other rows of the same turn number follow each
    other by role and text. Turns without a number come first. Marks of turns
    inside a text are broken up, so that a text can't end its turn.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.coalesce(F.floor(F.col(turn) / PART_TURNS), F.lit(0)).cast("long").alias("part"),
        F.struct(
            F.col(turn).alias("turn"),
            F.lower(F.trim(F.col(role))).alias("role"),
            F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"),
        ).alias("said"),
    )
    parts = _cut_crowded_parts(rows).groupBy("conv_id", "part", "piece").agg(F.array_sort(F.collect_set("said")).alias("said")).withColumn("roles", F.col("said.role"))
    costs = parts.select("conv_id", F.struct("part", "piece", _costs("roles").alias("costs")).alias("costs"))
    costs = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list("costs")).alias("parts")).withColumn("ways", _ways("parts.costs"))
    ways = costs.select("conv_id", F.size("parts").alias("n_parts"), F.posexplode(F.arrays_zip("parts", "ways")).alias("at", "both")).select(
        F.col("conv_id").alias("way_of"), F.col("both.parts.part").alias("way_part"), F.col("both.parts.piece").alias("way_piece"),
        "at", "both.ways.first", "both.ways.last", (F.col("at") == F.col("n_parts") - 1).alias("ends"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("way_of")) & (F.col("part") == F.col("way_part")) & (F.col("piece") == F.col("way_piece"))
    joined = parts.join(ways, same).select("conv_id", F.col("at").alias("part"), "said", "first", "last", "ends", _steps("roles", "first", "last").alias("steps"))

    def written(said, step, i):
        begins = F.when((F.col("first") == START) & (i == 0), F.lit("")).otherwise(F.lit(CLOSE))
        inserted = F.when(step["empty"] == "", F.lit("")).otherwise(F.concat(_open(step["empty"]), F.lit(CLOSE)))
        return F.when(step["action"] == "merge", F.concat(F.lit("\n"), said["text"])).otherwise(F.concat(begins, inserted, _open(step["role"]), said["text"]))

    pieces = F.transform(F.arrays_zip("said", "steps"), lambda x, i: written(x["said"], x["steps"], i))
    answer = F.concat(_open(F.lit(ASSISTANT)), F.lit(CLOSE))
    end = F.when(~F.col("ends"), F.lit("")).otherwise(
        F.concat(
            F.lit(CLOSE),
            F.when(F.col("last") == SYSTEM, F.concat(_open(F.lit(USER)), F.lit(CLOSE))).otherwise(""),
            F.when(F.col("last") != ASSISTANT, answer).otherwise(""),
        )
    )
    changed = F.size(F.filter("steps", lambda s: (s["action"] != "keep") | (s["empty"] != "")))
    return joined.select("conv_id", "part", F.size("said").alias("n_turns"), changed.alias("repaired"), F.concat(F.array_join(pieces, ""), end).alias("chat"))


def conversation_chats(spark: SparkSession, root: str) -> DataFrame:
    """Repair and render every conversation for fine-tuning a chat model."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
