"""Match user actions against rules that change while the actions stream in.

Actions and rules are two inputs of one running query. Users are dealt over a fixed number of slots, each with keyed
state of its own; every rule goes to all slots, so each can judge its users' actions alone. An action waits until the
watermark has passed it. Then all rules up to its time are there, and it is compared with the one in force at that
time and with the user's action before it. Rules that come later never change a result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.plans.actions import KEPT_ACTIONS_SQL, keyed_actions_of
from rillet.session import ensure_utc
from rillet.streaming.replay import run_available, scratch_dir, table_stream
from rillet.streaming.stateful import ship_by_value, use_rocksdb_state

#: Slots that users are dealt over. A query must keep its number across restarts.
SLOTS = 64
#: Rows that one value of a slot's state holds at most.
ROWS_PER_VALUE = 10_000

ACTION = ["at", "action_id", "user_key", "info"]
RULE = ["at", "rule_seq", "first_action", "second_action", "topic"]
JUDGED = "action_id long, user_key string, info string, prev_info string, rule_seq long, topic string, matched boolean"


def judge(actions: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Put each action, given with its ``prev_info``, under the rule in force; both are in order of time."""
    place = np.searchsorted(rules["at"].to_numpy(), actions["at"].to_numpy(), "right") - 1
    rule = rules[RULE[1:]].reset_index(drop=True).reindex(np.where(place < 0, -1, place)).reset_index(drop=True)
    rows = pd.concat([actions.reset_index(drop=True), rule], axis=1)
    rows["matched"] = ((rows["prev_info"] == rows["first_action"]) & (rows["info"] == rows["second_action"])).astype(bool)
    return rows.astype({"rule_seq": "Int64"})[["action_id", "user_key", "info", "prev_info", "rule_seq", "topic", "matched"]]


def with_held(state, new: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    """The rows that a list state holds and new ones, in an order of whole numbers."""
    held = [pd.DataFrame(dict(zip(new.columns, values))) for values in state.get()] if state.exists() else []
    return pd.concat([rows for rows in (*held, new) if len(rows)] or [new]).astype(dict.fromkeys(order, "int64")).sort_values(order).reset_index(drop=True)


def hold(state, rows: pd.DataFrame) -> None:
    """Let a list state hold these rows only. A value has a list per column for many rows, as each value costs far more than a row."""
    state.clear()
    if len(rows):
        blocks = (rows.iloc[start:start + ROWS_PER_VALUE].astype(object) for start in range(0, len(rows), ROWS_PER_VALUE))
        state.put([tuple(block[c].tolist() for c in block) for block in blocks])


class ActionsUnderRules(StatefulProcessor):
    """One slot: its waiting actions, the rules that may still matter, and the last action of each of its users."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "at array<long>, action_id array<long>, user_key array<string>, info array<string>")
        self.rules = handle.getListState("rules", "at array<long>, rule_seq array<long>, first_action array<string>, second_action array<string>, topic array<string>")
        self.last = handle.getMapState("last_info", "user_key string", "info string")

    def _with_previous(self, actions: pd.DataFrame) -> pd.DataFrame:
        """Add each action's ``prev_info``, for the first of a user from state, and keep the users' last ones there."""
        by_user = actions.groupby("user_key", sort=False)["info"]
        actions = actions.assign(prev_info=by_user.shift(1).astype(object).where(lambda info: info.notna(), None))
        for row, user in actions["user_key"].drop_duplicates().items():
            if self.last.containsKey((user,)):
                actions.at[row, "prev_info"] = self.last.getValue((user,))[0]
        for user, info in by_user.last().items():
            self.last.updateValue((user,), (info,))
        return actions

    def _release(self, new: pd.DataFrame, watermark_ms: int) -> Iterator[pd.DataFrame]:
        rules = with_held(self.rules, new.loc[new["is_rule"], RULE], ["at", "rule_seq"]).drop_duplicates(["at", "rule_seq"])
        actions = with_held(self.waiting, new.loc[~new["is_rule"], ACTION], ["at", "action_id"])
        passed = actions["at"] // 1000 <= watermark_ms
        if passed.any():
            yield judge(self._with_previous(actions[passed]), rules)
        left = actions[~passed]
        ended = int((rules["at"] // 1000 <= watermark_ms).sum()) - 1
        hold(self.waiting, left)
        hold(self.rules, rules.iloc[max(ended, 0):])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(left):
            self.handle.registerTimer(int(left["at"].min()) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._release(pd.concat(list(rows), ignore_index=True), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        nothing = pd.DataFrame({c: [] for c in dict.fromkeys(ACTION + RULE)}).assign(is_rule=pd.Series([], dtype=bool))
        yield from self._release(nothing, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def match_changing_rules(actions: DataFrame, rules: DataFrame, delay: str = "10 seconds", slots: int = SLOTS) -> DataFrame:
    """Every action that has an id and info with the rule in force at its time, and whether it completes that rule.

    Both inputs may be out of order by up to ``delay``, and one may lag behind the other by as much. Of rules that arrive
    at the same time the one with the largest ``rule_seq`` holds; redelivered ones count once. ``prev_info`` is null for
    a user's first action, ``rule_seq`` and ``topic`` are where no rule has arrived yet.
    """
    use_rocksdb_state(actions.sparkSession)
    ship_by_value(sys.modules[__name__])
    acts = keyed_actions_of(actions).select(F.pmod(F.xxhash64("user_key"), F.lit(slots)).alias("slot"), "ts", "action_id", "user_key", "info",
                                            F.lit(False).alias("is_rule"), F.lit(0).cast("long").alias("rule_seq"), *(F.lit("").alias(c) for c in RULE[2:]))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))
    news = rules.select(everywhere.alias("slot"), F.col("effective_at").alias("ts"), F.lit(0).cast("long").alias("action_id"), F.lit("").alias("user_key"),
                        F.lit("").alias("info"), F.lit(True).alias("is_rule"), "rule_seq", *RULE[2:])
    both = acts.unionByName(news).withColumn("at", F.unix_micros("ts")).withWatermark("ts", delay)
    return both.groupBy("slot").transformWithStateInPandas(statefulProcessor=ActionsUnderRules(), outputStructType=JUDGED, outputMode="Append", timeMode="EventTime")


def action_rule_stream_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """User actions and rule changes streamed into one query; returns what it has written at the end."""
    ensure_utc(spark)
    run = scratch_dir(spark, "changing-rules")
    matched = match_changing_rules(table_stream(spark, base_dir, "user_actions"), table_stream(spark, base_dir, "action_rule_updates"), "0 seconds")
    run_available(matched.writeStream.format("parquet").option("path", f"{run}/matched").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    return spark.read.parquet(f"{run}/matched")


ACTION_RULE_STREAM_UPDATES_SQL = f"""
WITH r AS (SELECT *, lead(effective_at) OVER (ORDER BY effective_at, rule_seq) AS valid_to FROM (SELECT DISTINCT * FROM action_rule_updates) u)
SELECT k.action_id, k.user_key, k.info, k.prev_info, r.rule_seq, r.topic,
       coalesce(k.prev_info = r.first_action AND k.info = r.second_action, false) AS matched
FROM ({KEPT_ACTIONS_SQL}) k LEFT JOIN r ON k.ts >= r.effective_at AND (r.valid_to IS NULL OR k.ts < r.valid_to)
"""
